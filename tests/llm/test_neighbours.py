"""Nearest vectors against exhaustive search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanmetrics.llm import neighbours


def test_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 1500)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 40)
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(4000, 24)).astype(np.float32)
    vectors[1000:1400] = vectors[1000]  # many equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(4000, None, "x"), (4050, [0.0] * 24, "x"), (4100, [float("nan")] * 24, "x"), (4150, [], "x"), (None, rows[0][1], "x"), (4200, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = neighbours.nearest_vectors(table, table.where(F.col("vec_id") % 50 == 0)).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 4000, 50))
    wide = vectors.astype(np.float64)
    norms = np.linalg.norm(wide, axis=1)
    hits = 0
    for q, near in got.items():
        cosine = (wide * wide[q]).sum(axis=1) / (norms * norms[q])
        best = [i for i in np.lexsort((np.arange(4000), -cosine)) if i != q][:5]
        hits += len({i for i, _ in near} & set(best))
        assert [s for _, s in near] == pytest.approx([cosine[i] for i, _ in near], abs=1e-14)
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and len(near) == 5
    assert hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[1100]] == [1000, 1001, 1002, 1003, 1004]


def test_few_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in neighbours.nearest_vectors(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert neighbours.nearest_vectors(table.limit(0), table.limit(0)).count() == 0
