"""Near-duplicate groups against exhaustive comparison."""

from __future__ import annotations

import random
import re

from spanmetrics.llm import near_duplicates as module
from spanmetrics.llm.near_duplicates import near_duplicates


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: _shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_equal_exhaustive_comparison(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts: dict[int, str | None] = {}
    for _ in range(25):  # made-up documents, each with copies of which a few words differ
        base = [draw.choice(words) for _ in range(draw.randint(3, 120))]
        for _ in range(draw.randint(1, 5)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts[len(texts)] = draw.choice([" ", "\n", "\t "]).join(copy).upper()
    for odd in (None, "", "  \n", "one two", "One  TWO", "ÄÖ ü", "äÖ ü"):
        texts[len(texts)] = odd
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, node int")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    expected = _brute_force(texts)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.n_shingles == len(_shingles(texts[i])) and r.kept == (expected[i] == i) for i, r in found.items())


def test_copies_that_only_resemble_their_original(spark, monkeypatch):
    monkeypatch.setattr(module, "NODE_LIMIT", 12)
    monkeypatch.setattr(module, "LEVELS", module.START_DEPTH)  # nodes that are large at first stay large
    draw = random.Random(5)
    original = [f"w{i}" for i in range(400)]
    texts: dict[int, str | None] = {}
    for i in range(150):  # made-up copies: each is 0.8 like the original, and about 0.65 like the others
        copy = list(original)
        for k in draw.sample(range(0, 395, 5), 8):
            copy[k + 2] = f"x{i}-{k}"
        texts[i] = " ".join(copy)
    texts[1000] = " ".join(original)
    sets = {i: _shingles(t) for i, t in texts.items()}
    assert all(len(s & sets[1000]) >= 0.75 * len(s | sets[1000]) for s in sets.values())
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 151


def test_documents_linked_with_a_large_group_at_its_border_only(spark, monkeypatch):
    monkeypatch.setattr(module, "NODE_LIMIT", 12)
    draw = random.Random(8)
    original = [f"w{i}" for i in range(400)]
    changed = lambda words, places, mark: [f"{mark}-{i}" if i in places else x for i, x in enumerate(words)]
    texts: dict[int, str | None] = {1: " ".join(original)}
    for i in range(40):  # made-up copies of one original, each with a further copy that only resembles the first
        places = draw.sample(range(2, 400, 5), 16)
        near = changed(original, places[:8], f"a{i}")
        texts[100 + i] = " ".join(near)
        if i % 4 == 0:
            texts[200 + i] = " ".join(changed(near, places[8:], f"b{i}"))
    for i in range(20):  # half of the original: like no other document
        texts[300 + i] = " ".join(changed(original, draw.sample(range(2, 400, 5), 24), f"c{i}"))
    expected = _brute_force(texts)
    assert expected[200] == 1 and expected[300] == 300
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_pairs_whose_ids_have_equal_hash_sums(spark):
    rows = []
    for name, pair in (("a", (1100, 2905)), ("b", (3856, 3939))):  # the sums of the low 40 bits of xxhash64 are equal
        text = " ".join(f"{name}{i}" for i in range(100))
        rows += [(pair[0], text), (pair[1], text + " end")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1100: 1100, 2905: 1100, 3856: 3856, 3939: 3856}


def test_only_documents_that_may_be_similar_are_compared_on_their_sets(spark, monkeypatch):
    draw = random.Random(2)
    rows = []
    for i in range(300):  # made up for the test: all share one passage, and every tenth has a copy with another end
        text = " ".join([f"shared{k}" for k in range(12)] + [f"w{draw.randrange(10**6)}" for _ in range(80)])
        rows += [(i, text)] + ([(1000 + i, text + " end")] if i % 10 == 0 else [])
    sent = []
    sets = module._sets
    monkeypatch.setattr(module, "_sets", lambda docs, leaves: sent.append(leaves.count()) or sets(docs, leaves))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}
    assert sum(sent) == 60  # each pair once, though it meets in many nodes


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
