"""Targets against a plain calculation, and how near the mix comes to them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from spanmetrics.llm.mixing import mix_sources, take_mix


def _targets(sizes: dict, weights=(3, 1, 2)) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        above = {s for s in names if target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "a", "a", "a", "é", "Z", "b", None]), " ".join(["w"] * draw.randint(0, 60)), 1) for i in range(3000)]
    rows += [(3000, "a", None, 1), (3001, "empty", "", 1), (3002, "a", "long " * 9000, 1), (5, "a", "one two", 1), (5, "a", "one two", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n int")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mix_sources(docs.repartition(3)).collect())
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
        assert 0 <= r.copies <= 2
    expected = _targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= longest[source]


def test_taken_rows_keep_all_columns(spark):
    rows = [(i, "ab"[i % 2], "word " * (i % 7), 100 + i, f"copy {i}", i / 2, "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int, copy string, copies double, `a.b` string")
    mixed = mix_sources(docs)
    copies = {r.doc_id: r.copies for r in mixed.collect()}
    taken = take_mix(docs, mixed)
    assert taken.dtypes == docs.dtypes
    assert sorted(map(tuple, taken.collect())) == sorted(row for row in rows for _ in range(copies[row[0]]))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
