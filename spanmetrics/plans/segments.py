"""K-means over stored rows, with all starts and all numbers of clusters in the same passes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmetrics.operators.sums import array_sum, matrix

#: Rows that the starts are chosen from: those of the least hashes. All rows take part in the fit.
START_ROWS = 20_000
PASSES, CLOSE = 100, 1e-9


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _cluster_sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each centre the number of its rows, the sum of their squares, and their sum."""
    own = np.eye(len(centres))[_nearest(x, centres)]
    return own.T @ np.column_stack([np.ones(len(x)), (x**2).sum(axis=1), x])


def _moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Means of the clusters; a centre without rows stays."""
    return np.where(sums[:, :1] > 0, sums[:, 2:] / np.maximum(sums[:, :1], 1), centres)


def _start(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centres by k-means++ on ``x``, moved until they rest there."""
    draw = np.random.default_rng(seed)
    chosen = [x[draw.integers(len(x))]]
    while len(chosen) < k:
        gap = ((x[:, None] - np.array(chosen)) ** 2).sum(axis=2).min(axis=1)
        chosen.append(x[draw.choice(len(x), p=gap / gap.sum()) if gap.sum() > 0 else draw.integers(len(x))])
    centres = np.array(chosen)
    for _ in range(PASSES):
        before, centres = centres, _moved(centres, _cluster_sums(x, centres))
        if np.abs(centres - before).max() < CLOSE:
            break
    return centres


def fit_centres(rows: DataFrame, columns: Sequence[str], ks: Sequence[int], starts: int = 10) -> dict[int, np.ndarray]:
    """For each k the centres of the best of ``starts`` runs by within-cluster sum of squares.

    ``rows`` are stored rows with restaurant_id. Without rows there are no centres.
    """
    x = F.array(*(F.col(c).cast("double") for c in columns)).alias("x")
    featured = rows.select(x)
    first = rows.select(x, F.xxhash64("restaurant_id").alias("hash"), "restaurant_id").orderBy("hash", "restaurant_id").limit(START_ROWS)
    sample = np.array([r["x"] for r in first.select("x").collect()])  # START_ROWS at most
    if not len(sample):
        return {}
    runs = [(k, _start(sample, k, seed)) for k in ks for seed in range(starts)]

    def sums_of(centres: list[np.ndarray]) -> np.ndarray:
        work = lambda batch: np.concatenate([_cluster_sums(matrix(batch, "x"), c) for c in centres])
        return array_sum(featured, work, (sum(map(len, centres)), len(columns) + 2))

    centres, costs, moving = [c for _, c in runs], [0.0] * len(runs), list(range(len(runs)))
    for _ in range(PASSES):
        sums, edges, still = sums_of([centres[i] for i in moving]), np.cumsum([0, *(len(centres[i]) for i in moving)]), []
        for i, a, b in zip(moving, edges, edges[1:]):
            before, own = centres[i], sums[a:b]
            centres[i] = _moved(before, own)
            # Sum of squares around the means of the clusters, which the centres are once they rest.
            costs[i] = (own[:, 1] - (own[:, 2:] ** 2).sum(axis=1) / np.maximum(own[:, 0], 1)).sum()
            if np.abs(centres[i] - before).max() >= CLOSE:
                still.append(i)
        moving = still
        if not moving:
            break
    best: dict[int, tuple[float, np.ndarray]] = {}
    for (k, _), cost, found in zip(runs, costs, centres):
        if k not in best or cost < best[k][0]:
            best[k] = cost, found
    return {k: found for k, (_, found) in best.items()}


def assign(rows: DataFrame, columns: Sequence[str], centres: np.ndarray) -> DataFrame:
    """restaurant_id and ``segment``, the number of its nearest centre."""

    def nearest(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["restaurant_id"], pa.array(_nearest(matrix(batch, "x"), centres), pa.int32())], names=["restaurant_id", "segment"])

    x = F.array(*(F.col(c).cast("double") for c in columns)).alias("x")
    return rows.select("restaurant_id", x).mapInArrow(nearest, "restaurant_id long, segment int")


def silhouettes(rows: DataFrame, columns: Sequence[str], centres: dict[int, np.ndarray]) -> list[tuple[int, float]]:
    """Mean silhouette by squared distance for each k, from two passes for all of them.

    The mean squared distance of a row to a cluster follows from the cluster's number of rows,
    their sum and the sum of their squares. A row that is alone in its cluster counts 0.
    """
    featured = rows.select(F.array(*(F.col(c).cast("double") for c in columns)).alias("x"))
    sets = list(centres.values())
    edges = np.cumsum([0, *map(len, sets)])
    sums = array_sum(featured, lambda batch: np.concatenate([_cluster_sums(matrix(batch, "x"), c) for c in sets]), (edges[-1], len(columns) + 2))

    def work(batch: pa.RecordBatch) -> np.ndarray:
        x, out = matrix(batch, "x"), []
        for c, a, b in zip(sets, edges, edges[1:]):
            size, squares, total = sums[a:b, 0], sums[a:b, 1], sums[a:b, 2:]
            gaps = (x**2).sum(axis=1)[:, None] + (squares - 2 * x @ total.T) / np.maximum(size, 1)
            own, line = _nearest(x, c), np.arange(len(x))
            inner = gaps[line, own] * size[own] / np.maximum(size[own] - 1, 1)
            gaps[line, own] = np.inf
            gaps[:, size == 0] = np.inf
            outer = gaps.min(axis=1)
            counts = (size[own] > 1) & np.isfinite(outer) & (np.maximum(inner, outer) > 0)
            out.append([np.where(counts, (outer - inner) / np.where(counts, np.maximum(inner, outer), 1), 0).sum(), len(x)])
        return np.array(out)

    return [(k, float(total / count)) for k, (total, count) in zip(centres, array_sum(featured, work, (len(sets), 2)))]
