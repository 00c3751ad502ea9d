"""License notices in texts, against exact containment in plain Python."""

from __future__ import annotations

import random
import re

from spanmetrics.llm.licenses import HEADERS, TEMPLATES, all_templates, find_licenses


def _shingles(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_equals_exact_containment(spark):
    draw = random.Random(6)
    filler = lambda: " ".join(draw.choice(["under", "the", "license", "river", "of", "stone"]) for _ in range(draw.randint(0, 60)))
    texts: list[str | None] = [None, "", "MIT License", "released UNDER the\nMIT   license!"]
    for _ in range(150):  # made-up documents with whole, cut and altered notices
        notice = draw.choice(TEMPLATES)[1].split()
        if draw.random() < 0.5:
            notice[draw.randrange(len(notice))] = "other"
        texts.append(f"{filler()} {' '.join(notice[draw.choice([0, 0, 1]) :])} {filler()}")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    expected = set()
    for i, text in enumerate(texts):
        own = _shingles(text or "")
        expected |= {(i, name) for name, notice in TEMPLATES if 100 * len(own & _shingles(notice)) >= 75 * len(_shingles(notice))}
    found = find_licenses(docs)
    assert {(r.doc_id, r.license) for r in found.collect()} == expected and len(expected) > 60
    assert find_licenses(docs.limit(0)).count() == 0


def test_headers_and_full_texts_name_their_license_only(spark):
    known = [*HEADERS, *all_templates()[len(TEMPLATES) + len(HEADERS) :]]
    texts = [f"Some words before. {text} And some after." for _, text in known]
    both = " ".join(text for name, text in HEADERS if name in ("GPL-2.0", "GPL-3.0"))
    docs = spark.createDataFrame(list(enumerate([*texts, both])), "doc_id long, text string")
    found: dict[int, set] = {}
    for r in find_licenses(docs).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert found == {i: {name} for i, (name, _) in enumerate(known)} | {len(known): {"GPL-2.0", "GPL-3.0"}}


def test_generated_code_is_short_enough_to_be_compiled(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = find_licenses(docs)._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The JVM leaves methods of over 8,000 bytes to its interpreter.
    assert parts.size() and max(parts.apply(k)._3().maxMethodCodeSize() for k in range(parts.size())) < 8000
