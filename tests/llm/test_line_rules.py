"""Measures of texts against plain Python, and boilerplate lines of hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from spanmetrics.llm.line_rules import judge_documents, without_lines


def _measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(threes)
    repeated = {i + k for i, x in enumerate(threes) if seen[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_and_boilerplate(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß漢#|") for _ in range(draw.randint(1, 6)))
    menu = "Home | About us | Contact page " * 4
    rows = []
    for i in range(60):  # made-up pages; those of "shop" share a menu with changing numbers
        lines = [" ".join(word() for _ in range(draw.randint(1, 30))) for _ in range(draw.randint(1, 9))]
        rows.append((i, "\n".join(lines + lines[: draw.randint(0, 2)]), "blog"))
    for i in range(60, 90):
        rows.append((i, f"{menu}{i}\n" + " ".join(word() for _ in range(4 if i % 2 else 80)), "shop"))
    rows += [(90, None, None), (91, "", "blog"), (92, "a b c " * 9000, "blog"), (93, " \r\n\t\n", None), (94, rows[3][1], "blog"), (94, rows[3][1], "blog")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = judge_documents(docs)
    found = sorted(judged.collect(), key=lambda r: r.doc_id)
    assert len(found) == len(rows)
    for (i, text, _), r in zip(rows, found):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(text), i
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        if i < 60:
            assert r.kept != r.base_failed
    shop = {r.doc_id: r for r in found if 60 <= r.doc_id < 90}
    assert all((r.n_left < r.n_words) == (i > 60) for i, r in shop.items())
    left = {r.doc_id: r.text for r in without_lines(docs, judged).where("source = 'shop'").collect()}
    assert all("About" not in text for i, text in left.items() if i > 60) and len(left) >= 14


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
