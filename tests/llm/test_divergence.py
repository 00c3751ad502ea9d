"""Distances of sources against plain Python over every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from spanmetrics.llm import divergence
from spanmetrics.llm.divergence import source_divergence


def _expected(rows: list[tuple]) -> list[tuple]:
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((x or "" for x in row) for row in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    out = []
    for lang, own in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def probabilities(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1000000000 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {source: probabilities(counts[lang, source]) for source in own}
        q = probabilities(sum((counts[lang, source] for source in own), Counter()))
        f = lambda a, b: (a - b) ** 2 // b
        for source in own:
            pairs = [(other, sum(f(p[source][t], p[other][t]) for t in kept)) for other in own if other != source]
            terms = [(t, f(p[source][t], q[t])) for t in kept if counts[lang, source][t] and p[source][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                most = 200 if part == "term" else len(items)
                out += [(lang, source, part, item, value, i) for i, (item, value) in enumerate(items[:most], 1)]
    return sorted(out)


def _found(spark, rows) -> list[tuple]:
    docs = spark.createDataFrame([(*row, 7) for row in rows], "text string, lang string, source string, rank int")
    return sorted(map(tuple, source_divergence(docs).select("lang", "source", "part", "item", "value", "rank").collect()))


def test_equal_to_every_term(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_BITS", 4)  # several slices for each language
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeßé漢") for _ in range(draw.randint(1, 3))) for _ in range(900)]
    rows = []
    for _ in range(400):
        lang, source = draw.choice(["en", "de", None]), draw.choice(["a", "b", "ä", "Z", None])
        start = 0 if source == "a" else draw.randint(0, 300)
        text = " ".join(draw.choice(words[start : start + draw.choice([20, 600])]) for _ in range(draw.randint(0, 60)))
        rows.append((text.title().replace("É", "é") if draw.random() < 0.2 else text, lang, source))
    rows += rows[:5] + [(None, "en", "silent"), ("", "en", "silent"), ("Eins zwei 3", "rare", "x"), ("Eins", "rare", "y"), ("1 2", "digits", "x")]
    rows.append(("word-" * 20_000, "en", "a"))
    assert _found(spark, rows) == _expected(rows)


def test_empty_table(spark):
    assert _found(spark, []) == []
