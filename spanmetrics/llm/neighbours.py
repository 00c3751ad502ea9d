"""Nearest vectors by cosine, found through a kd-tree over a few stable projections.

Unit vectors are projected on a few Gaussian directions. For two vectors at distance d,
the squared distance of their projections over d squared follows a chi-square
distribution, however many dimensions the vectors have. So a kd-tree over the
projections hands out neighbours nearest first, each is verified on its full vector,
and the search ends once a better one would have had to show up already with
probability ``CONFIDENCE``.

The table is cut into shards by a hash of the id, each with a tree of its own; queries
go to the shards in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmetrics.llm.storage import stored
from spanmetrics.llm.words import runs

PROJECTIONS = 8
CONFIDENCE = 0.97
SHARD, QUERY_BLOCK = 16_384, 1024
LEAF, STEP = 32, 16


def chi_square_quantile(share: float, freedom: int) -> float:
    """Below this value lies ``share`` of a chi-square distribution; ``freedom`` is even."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 4  # half the tried value
        below = 1 - math.exp(-x) * sum(x**i / math.factorial(i) for i in range(freedom // 2))
        low, high = (2 * x, high) if below < share else (low, 2 * x)
    return high


def _directions(dimensions: int) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(dimensions, PROJECTIONS))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def kd_leaves(points: np.ndarray) -> np.ndarray:
    """Order of the points in which each ``LEAF`` neighbours are a leaf of a kd-tree."""
    order = np.arange(len(points))
    todo = [(0, len(points))]
    while todo:
        a, b = todo.pop()
        if b - a <= LEAF:
            continue
        own = points[order[a:b]]
        axis = np.ptp(own, axis=0).argmax()
        half = max(1, (b - a) // LEAF // 2) * LEAF
        order[a:b] = order[a:b][np.argpartition(own[:, axis], half)]
        todo += [(a, a + half), (a + half, b)]
    return order


def _index(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """One row for each shard: its distinct vectors in leaf order, with their smallest ids."""
    for shard in runs(batches, "shard"):
        ids = shard["vec_id"].to_numpy()
        vectors = np.stack(shard["embedding"].to_numpy())
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        first = np.ones(len(ids), bool)
        first[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        kind = np.cumsum(first) - 1
        # Equal vectors are equally near; ties go to the smaller ids, so no others can be asked for.
        own = np.full((kind[-1] + 1, keep), -1, np.int64)
        place = np.arange(len(ids)) - np.flatnonzero(first)[kind]
        few = place < keep
        own[kind[few], place[few]] = ids[few]
        held = np.zeros(own.shape, bool)
        held[kind[few], place[few]] = True
        vectors = vectors[first]
        order = kd_leaves(_unit(vectors.astype(np.float64)) @ _directions(vectors.shape[1]))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([shard["shard"][0].as_py()]),
                pa.array([shard["dimensions"][0].as_py()], pa.int32()),
                *(pa.array([x[order].tobytes()], pa.binary()) for x in (own, held, vectors)),
            ],
            names=["shard", "dimensions", "ids", "held", "vectors"],
        )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in runs(batches, "block"):
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([block["dimensions"][0].as_py()], pa.int32()),
                pa.array([block["vec_id"].to_numpy().tobytes()], pa.binary()),
                pa.array([np.stack(block["embedding"].to_numpy()).tobytes()], pa.binary()),
            ],
            names=["dimensions", "query_ids", "queries"],
        )


class _Shard:
    def __init__(self, dimensions: int, ids: bytes, held: bytes, vectors: bytes, keep: int) -> None:
        self.vectors = np.frombuffer(vectors, np.float32).reshape(-1, dimensions).astype(np.float64)
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.ids = np.frombuffer(ids, np.int64).reshape(-1, keep)
        self.held = np.frombuffer(held, bool).reshape(-1, keep)
        self.unit = self.vectors / self.norms[:, None]
        self.directions = _directions(dimensions)
        points = self.unit @ self.directions
        edges = np.arange(0, len(points), LEAF)
        self.low, self.high = np.minimum.reduceat(points, edges), np.maximum.reduceat(points, edges)

    def nearest(self, query_id: int, query: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest found, in any order, ties to smaller ids."""
        norm = math.sqrt((query**2).sum())
        unit = query / norm
        point = unit @ self.directions
        gap = (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)
        leaves = np.argsort(gap)
        places, cosines = [], []
        best = np.full(k + 1, -2.0)  # one more: the query itself may be among them
        for a in range(0, len(leaves), STEP):
            if gap[leaves[a]] > limit * (2 - 2 * best[0]):
                break
            rows = (leaves[a : a + STEP, None] * LEAF + np.arange(LEAF)).ravel()
            rows = rows[rows < len(self.unit)]
            near = self.unit[rows] @ unit
            places.append(rows)
            cosines.append(near)
            best = np.sort(np.concatenate([best, near]))[-k - 1 :]
        rows, near = np.concatenate(places), np.concatenate(cosines)
        rows = rows[near >= best[0] - 1e-9]
        # The same sum for every pair, so that equal vectors get equal scores.
        exact = (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * norm)
        ids, held = self.ids[rows], self.held[rows]
        scores = np.broadcast_to(exact[:, None], ids.shape)[held]
        ids = ids[held]
        other = ids != query_id
        ids, scores = ids[other], scores[other]
        top = np.lexsort((ids, -scores))[:k]
        return ids[top], scores[top]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    limit = chi_square_quantile(CONFIDENCE, PROJECTIONS)
    last, shard = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != last:
                last, shard = row["shard"], _Shard(row["dimensions"], row["ids"], row["held"], row["vectors"], k + 1)
            query_ids = np.frombuffer(row["query_ids"], np.int64)
            queries = np.frombuffer(row["queries"], np.float32).reshape(len(query_ids), -1).astype(np.float64)
            found = [shard.nearest(i, q, k, limit) for i, q in zip(query_ids.tolist(), queries)]
            counts = [len(ids) for ids, _ in found]
            yield pa.RecordBatch.from_arrays(
                [np.repeat(query_ids, counts), np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])],
                names=["query_id", "vec_id", "score"],
            )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by cosine, but its own id.

    Both hold vec_id and embedding (floats). Returns query_id, ``rank`` from 1, vec_id and
    ``score``, the cosine in double precision; ties go to the smaller id. Vectors that are
    null, empty, zero, or hold a null or a number that is not finite take no part, nor do
    rows without id; vectors of other dimensions are no candidates. With fewer than k
    candidates all are returned. If an id stands in several rows, its nearest counts.
    """
    valid = F.expr("embedding is not null and vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity')) and exists(embedding, x -> x <> 0)")
    clean = lambda df: df.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<float>")).where(valid).withColumn("dimensions", F.size("embedding"))
    rows, asked = clean(vectors), clean(queries)
    sizes = {row[0]: row[1] for row in rows.groupBy("dimensions").count().collect()}
    blocks = {row[0]: row[1] for row in asked.groupBy("dimensions").count().collect()}
    by_size = lambda counts, most: F.coalesce(*(F.when(F.col("dimensions") == d, -(-n // most)) for d, n in counts.items()), F.lit(1))
    key = lambda parts, hashed: F.xxhash64("dimensions", F.pmod(hashed, parts))
    shards, width = by_size(sizes, SHARD), by_size(blocks, QUERY_BLOCK)
    index = stored(
        rows.withColumn("shard", key(shards, F.xxhash64("vec_id", "embedding")))
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(lambda x: _index(x, k + 1), "shard long, dimensions int, ids binary, held binary, vectors binary"),
        "vector-index",
    )
    packed = (
        asked.withColumn("block", key(width, F.xxhash64("vec_id", "embedding", F.lit(1))))
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_packed, "dimensions int, query_ids binary, queries binary")
    )
    aimed = packed.withColumn(
        "shard", F.explode(F.transform(F.sequence(F.lit(0), shards - 1), lambda i: F.xxhash64("dimensions", i.cast("bigint"))))
    )
    found = (
        aimed.drop("dimensions")
        .join(index, "shard")
        .mapInArrow(lambda x: _search(x, k), "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
