"""Hard negatives against every pair, and intervals against true scores."""

from __future__ import annotations

import numpy as np
import pytest

from spanmetrics.llm import hard_negatives as hn


def _expected(rows, anchors):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for own, label, vector in anchors:
        near = sorted((-score(vector, v), i) for i, m, v in rows if m == label and i != own and len(v) == len(vector))[:5]
        far = sorted((-score(vector, v), i) for i, m, v in rows if m != label and len(v) == len(vector))
        for best, positive in near:
            inside = [(i, -s) for s, i in far if 30 * -best <= 100 * -s <= 90 * -best][:10]
            out += [(own, positive, rank, i, -best, s) for rank, (i, s) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_equal_to_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "BLOCK", 90)
    monkeypatch.setattr(hn, "PACK", 7)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(4, 24)) * 40
    rows = [(i, int(draw.integers(4)), (centres[draw.integers(4)] + draw.normal(size=24) * 40 * spread).astype(int).tolist()) for i in range(400)]
    rows += [(400 + i, i % 2, rows[8][2]) for i in range(30)]  # equal vectors: ties
    rows += [(500, 1, [0] * 24), (501, 1, [3, 4]), (502, 2, [3, 3]), (503, 1, [4, 4]), (504, 9, rows[0][2])]
    odd = [(600, None, [1] * 24), (601, 1, None), (602, 1, [None] * 24), (603, 1, []), (rows[0])]
    schema = "vec_id long, label int, vector array<long>"
    vectors = spark.createDataFrame(rows + odd, schema)
    found = hn.hard_negatives(vectors, vectors.where("vec_id % 10 = 0 or vec_id > 499")).collect()
    assert sorted(map(tuple, found)) == _expected(rows, [r for r in rows if r[0] % 10 == 0 or r[0] > 499])


@pytest.mark.parametrize("dimensions", [1, 64, 100])
def test_scores_stay_in_their_intervals(dimensions):
    draw = np.random.default_rng(dimensions)
    vectors = np.concatenate([draw.integers(-99, 99, (300, dimensions)), np.zeros((1, dimensions), int), np.full((1, dimensions), 5)])
    ids = np.arange(len(vectors))
    block = hn.Block(dimensions, *(x.tobytes() for x in (ids, ids, vectors, *hn.encode(vectors.astype(float)))))
    for anchor in vectors[-30:]:
        low, high = block.intervals(anchor)
        exact = vectors @ anchor
        assert (low <= exact).all() and (exact <= high).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hn.hard_negatives(none, none).count() == 0
