"""Repeated passages against a search through all windows."""

from __future__ import annotations

import random

import pytest

from spanmetrics.llm import passages


def _expected(rows: list[tuple]) -> dict:
    first: dict[tuple, int] = {}
    split = [(i, (text or "").encode().split()) for i, text, _ in rows]
    for i, words in split:
        for k in range(len(words) - 49):
            key = tuple(words[k : k + 50])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, words in split:
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)}
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


@pytest.mark.parametrize("hot", [2000, 3])
def test_equals_search_through_all_windows(spark, monkeypatch, hot):
    monkeypatch.setattr(passages, "HOT", hot)
    draw = random.Random(hot)
    word = lambda: draw.choice("abcdefghij") + str(draw.randint(0, 30))
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 70, 140, 30)]  # made-up passages
    rows = []
    for i in range(90):
        words = [word() for _ in range(draw.randint(0, 120))]
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(words))
            passage = draw.choice(shared)
            words[at:at] = passage[draw.randint(0, 4) :]
        rows.append((i, draw.choice([" ", "\n "]).join(words), "k"))
    rows += [(90, None, "k"), (91, "", "k"), (92, rows[7][1], "k"), (93, "x " * 400, "k"), (94, "x " * 120 + "y", "k"), (95, rows[7][1], "k")]
    docs = spark.createDataFrame(draw.sample(rows, len(rows)), "doc_id long, text string, key string")
    found = {r.row.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated_passages(docs).collect()}
    assert found == _expected(rows)
    laid_out = passages.remove_repeated_passages(docs, layout=True).collect()
    texts = {i: text or "" for i, text, _ in rows}
    for r in laid_out:
        assert r.kept_text.split() == found[r.row.doc_id][2].split() and r.row.key == "k"
        assert r.n_removed or r.kept_text == texts[r.row.doc_id]


def test_odd_tables(spark):
    text = " ".join(map(str, range(80)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [r.n_removed for r in passages.remove_repeated_passages(docs).collect()] == [0, 0, 0]
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0
