"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Vectors are turned by a random rotation, and of every coordinate one bit is kept, its sign.
With the code goes its alignment, the cosine between vector and code. The inner product of
code and anchor is a sum of bit counts over the anchor's quantised coordinates; what the
code leaves out of the vector is at right angles to it, so Cauchy-Schwarz bounds its part.
This gives every score an interval that it cannot leave. Only candidates whose interval
reaches into the result are scored, in integers on the full vectors.

Anchors go in packs to all blocks of rows, and each block hands on its best few for each.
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

#: Rows of a block, and anchors of a pack.
BLOCK, PACK = 8192, 256
#: Bits of an anchor's coordinates.
PLANES = 8
#: Rounding errors stay far below this part of a score's scale.
SLACK = 1e-6
BLOCK_SCHEMA = "dimensions int, block long, ids binary, labels binary, vectors binary, codes binary, alignments binary, norms binary"


def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(17).normal(size=(dimensions, dimensions)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of zeros and ones as rows of 64-bit words."""
    room = -bits.shape[1] % 64
    return np.packbits(np.pad(bits, ((0, 0), (0, room))), axis=1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of the rotated vectors, cosines between vectors and codes, and norms."""
    norms = np.linalg.norm(vectors, axis=1)
    turned = vectors / np.where(norms > 0, norms, 1)[:, None] @ _rotation(vectors.shape[1])
    return _packed(turned >= 0), np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1]), norms


class Block:
    """Vectors with their codes, in the order of their labels."""

    def __init__(self, dimensions: int, ids: bytes, labels: bytes, vectors: bytes, codes: bytes, alignments: bytes, norms: bytes) -> None:
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.vectors = np.frombuffer(vectors, np.int64).reshape(-1, dimensions)
        self.codes = np.frombuffer(codes, np.uint64).reshape(len(self.ids), -1)
        self.alignments, self.norms = np.frombuffer(alignments), np.frombuffer(norms)
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        self.left_out = np.sqrt(np.maximum(0, 1 - self.alignments**2))
        self.rotation, self.root = _rotation(dimensions), math.sqrt(dimensions)

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner product of ``anchor`` with every row."""
        turned = anchor @ self.rotation
        low, step = turned.min(), np.ptp(turned) / (2**PLANES - 1) or 1.0
        units = np.rint((turned - low) / step).astype(np.int64)
        planes = _packed((units >> np.arange(PLANES)[:, None] & 1).astype(np.uint8))
        counts = sum(np.bitwise_count(self.codes & plane).sum(axis=1, dtype=np.int64) << k for k, plane in enumerate(planes))
        with_code = (2 * (low * self.ones + step * counts) - (low * len(turned) + step * units.sum())) / self.root
        error = np.abs(turned - low - step * units).sum() / self.root
        length = np.linalg.norm(turned)
        across = np.sqrt(np.maximum(0, length**2 - np.maximum(0, np.abs(with_code) - error) ** 2))
        room = self.alignments * error + self.left_out * across + SLACK * length
        middle = self.alignments * with_code
        return self.norms * (middle - room), self.norms * (middle + room)

    def best(self, anchor: np.ndarray, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the rows at ``places`` the ``k`` of greatest score, ties to smaller ids."""
        scores = (self.vectors[places] * anchor).sum(axis=1)
        top = np.lexsort((self.ids[places], -scores))[:k]
        return places[top], scores[top]


def _reaching(low: np.ndarray, high: np.ndarray, sure: np.ndarray, k: int) -> np.ndarray:
    """Which rows may be among the ``k`` greatest, where those that are ``sure`` count at all."""
    certain = low[sure]
    return high >= np.partition(certain, -k)[-k] if len(certain) >= k else np.ones(len(high), bool)


def positives_of(block: Block, own_id: int, label: int, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's best rows with the anchor's label, but for its own."""
    low, high = (x[block.of_label(label)] for x in block.intervals(anchor))
    other = block.ids[block.of_label(label)] != own_id
    places = np.flatnonzero(other & _reaching(low, high, other, k)) + block.of_label(label).start
    places, scores = block.best(anchor, places, k)
    return block.ids[places], scores


def negatives_of(block: Block, label: int, anchor: np.ndarray, spans: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every span of scores, ids and scores of the block's best rows within it of other labels."""
    low, high = block.intervals(anchor)
    other = np.ones(len(block.ids), bool)
    other[block.of_label(label)] = False
    found = []
    for least, most in spans:
        possible = np.flatnonzero(other & (high >= least) & (low <= most))
        a, b = low[possible], high[possible]
        possible = possible[_reaching(a, b, (a >= least) & (b <= most), k)]
        places, scores = block.best(anchor, possible, len(possible))
        inside = np.flatnonzero((scores >= least) & (scores <= most))[:k]
        found.append((block.ids[places[inside]], scores[inside]))
    return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in runs(batches, "key"):
        dimensions = rows["dimensions"][0].as_py()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
        parts = (rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors, *encode(vectors.astype(np.float64)))
        values = [pa.array([dimensions], pa.int32()), rows["block"].slice(0, 1).combine_chunks(), *(pa.array([x.tobytes()], pa.binary()) for x in parts)]
        yield pa.RecordBatch.from_arrays(values, names=[x.split()[0] for x in BLOCK_SCHEMA.split(", ")])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, dict]]:
    """Every block with each anchor that it meets."""
    last, block = None, None
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            anchors = row["anchors"].flatten()
            rest = row.select([x.split()[0] for x in BLOCK_SCHEMA.split(", ")]).to_pylist()[0]
            key = rest["dimensions"], rest.pop("block")
            if key != last:
                last, block = key, Block(**rest)
            for k in range(len(anchors)):
                anchor = {name: anchors.field(name)[k] for name in ("vec_id", "label", "vector", "positives")}
                yield block, {name: np.array(x.values) if name == "vector" else x.as_py() for name, x in anchor.items()}


def _dealt(rows: DataFrame, most: int, name: str) -> DataFrame:
    """``rows`` with a number ``name`` that about ``most`` rows of the same dimensions share."""
    parts = rows.groupBy("dimensions").agg(F.ceil(F.count("*") / most).alias("parts"))
    return rows.join(parts, "dimensions").withColumn(name, F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")


def _meet(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every pack of anchors beside every block of the same dimensions."""
    blocks = index.groupBy("dimensions").agg((F.max("block") + 1).alias("blocks"))
    packs = (
        _dealt(anchors, PACK, "pack").groupBy("dimensions", "pack")
        .agg(F.collect_list(F.struct("vec_id", "label", "vector", "positives")).alias("anchors"))
        .join(blocks, "dimensions")
        .select("dimensions", "anchors", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    )
    return packs.join(index, ["dimensions", "block"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, span: tuple[int, int] = (30, 90), positives: int = 5, negatives: int = 10) -> DataFrame:
    """Hard negatives of every anchor, for each of its best ``positives`` rows of the same label.

    Both tables hold vec_id, label and ``vector``, an array of whole numbers; a score is the inner
    product. A negative has another label, and its score is ``span`` percent of the positive's,
    both ends included; the best ``negatives`` are returned, in order of ``rank``. Ties go to
    smaller ids. With fewer rows there are fewer results, and none for a positive below zero.
    Rows with a null take no part; rows of other dimensions do not meet. Of rows with the same
    vec_id the one of least label and vector counts.
    """
    clean = lambda df: (
        df.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>"))
        .where("vec_id is not null and label is not null and vector is not null and forall(vector, x -> x is not null) and size(vector) > 0")
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
        .withColumn("dimensions", F.size("vector"))
    )
    index = stored(
        _dealt(clean(vectors), BLOCK, "block")
        .withColumn("key", F.shiftleft(F.col("dimensions").cast("bigint"), 40) + F.col("block"))
        .repartition("key").sortWithinPartitions("key", "label", "vec_id")
        .mapInArrow(_blocks, BLOCK_SCHEMA),
        "coded-vectors",
    )
    asked = stored(clean(anchors), "anchors")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, anchor in _meetings(batches):
            ids, scores = positives_of(block, anchor["vec_id"], anchor["label"], anchor["vector"], positives)
            yield pa.RecordBatch.from_arrays([np.full(len(ids), anchor["vec_id"]), ids, scores], names=["vec_id", "positive_id", "score"])

    def hard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, anchor in _meetings(batches):
            spans = [(-(-span[0] * x["score"] // 100), span[1] * x["score"] // 100) for x in anchor["positives"]]
            for positive, (ids, scores) in zip(anchor["positives"], negatives_of(block, anchor["label"], anchor["vector"], spans, negatives)):
                same = (np.full(len(ids), x) for x in (anchor["vec_id"], positive["positive_id"], positive["score"]))
                yield pa.RecordBatch.from_arrays([*same, ids, scores], names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    empty = F.array().cast("array<struct<positive_id:bigint,score:bigint>>")
    place = F.expr("row_number() over (partition by vec_id order by score desc, positive_id)")
    best = (
        _meet(index, asked.withColumn("positives", empty)).mapInArrow(near, "vec_id long, positive_id long, score long")
        .withColumn("place", place).where(F.col("place") <= positives)
        .groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    )
    found = _meet(index, asked.join(stored(best, "positives"), "vec_id")).mapInArrow(
        hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    rank = F.expr("row_number() over (partition by anchor_id, positive_id order by negative_score desc, negative_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
