"""Rules of the URL filter, and its model on URLs without a rule."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spanmetrics.llm.urls import judge_urls

_CASES = {  # url: host, path, rule, verdict (None: the model's)
    "http://WWW.Example.com/en/1?x=1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
    "https://a.example.com/EN/": ("a.example.com", "/EN/", "com/", "allow"),
    "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://a.com": ("a.com", "", None, None),
    "http://b.net/fr/q#f": ("b.net", "/fr/q", "net/fr/", "block"),
    "http://b.net?u=://c.com/": ("b.net", "", None, None),
    "no scheme.com/": ("", "", None, None),
    "": ("", "", None, None),
}


def test_rules(spark):
    rows = [(i, url, "h") for i, url in enumerate(_CASES)] + [(99, None, "h")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    for (i, url, _), (host, path, rule, verdict) in zip(rows, _CASES.values()):
        r = found[i]
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert (found[99].host, found[99].path, found[99].rule) == ("", "", None)


def test_model_follows_the_ruled_urls(spark):
    draw = random.Random(4)  # made-up sites: words of one kind are blocked, of another allowed
    good, bad = ["garden", "library", "museum"], ["casino", "pills", "jackpot"]
    rows = []
    for i in range(900):
        words = good if i % 2 else bad
        name = draw.choice(words) + draw.choice(words)
        end = "org/x/" if i >= 600 else "com/x/" if i % 2 else "net/es/"
        rows.append((i, f"http://{name}.{end}{draw.choice(words)}"))
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string")).where("rule is null").collect()
    assert len(found) == 300
    assert sum((r.verdict == "allow") == bool(r.page_id % 2) for r in found) >= 285


def test_differences_equal_exact_counts(spark):
    draw = random.Random(7)  # made-up sites with numbers, so that most runs are rare
    ends = ["com/x/", "net/es/", "org/x/"]
    urls = [f"http://s{draw.randrange(10**9)}.{ends[i % 3]}{draw.randrange(10**12)}" for i in range(3000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    trains = {r[0] for r in pages.where(F.pmod(F.xxhash64("url"), F.lit(5)) != 0).select("page_id").collect()}
    runs = lambda url: [("    " + url)[i : i + 5] for i in range(len(url))]
    seen, before = ({"com": Counter(), "net": Counter()} for _ in range(2))
    for i in trains:
        if i % 3 < 2:
            for run in runs(urls[i]):
                for k in range(1, 6):
                    seen[ends[i % 3][:3]][run[-k:]] += 1
                    before[ends[i % 3][:3]][k, run[-k:-1]] += 1

    def likelihood(run: str, kind: str) -> float:
        p = 1 / 128
        for k in range(1, 6):
            p = (seen[kind][run[-k:]] + 2 * p) / (before[kind][k, run[-k:-1]] + 2)
        assert p < 1
        return math.log(p)

    found = judge_urls(pages).where("rule is null").collect()
    assert len(found) == 1000
    for r in found:
        url = urls[r.page_id]
        expected = sum(likelihood(run, "com") - likelihood(run, "net") for run in runs(url)) / len(url)
        assert r.difference == pytest.approx(expected, abs=1e-9)


def test_empty_table_and_one_sided_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://a.com/")], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages).collect()} == {"allow"}
    assert judge_urls(pages.limit(0)).count() == 0
