"""URL filter: host and path rules, and a character language model for the rest.

URLs that a rule allows and URLs that a rule blocks train one character model each:
how often every run of up to ``ORDER`` characters occurs. A character's probability
mixes all context lengths, longer ones weighing more the oftener they were seen. The
difference of the two log-likelihoods by character, cut at a calibrated value, judges
URLs without a rule. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanmetrics.llm.storage import stored

#: Verdict, host and start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
ORDER = 5
#: A run is common if it makes up more than this part of all; there are few such runs.
COMMON = 1 / 4096
SMOOTHING = 2.0
ALPHABET = 128.0
#: Every n-th URL with a rule calibrates the cut instead of being counted.
CALIBRATION = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or for null."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    part = lambda n: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits the host, or a parent domain, and the path."""
    fits = lambda rule: ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
    ordered = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    pick = lambda value: F.coalesce(*(F.when(fits(rule), F.lit(value(rule))) for rule in ordered), F.lit(None).cast("string"))
    return pick(lambda rule: rule[1] + rule[2]), pick(lambda rule: rule[0])


def _full_runs(url: Column) -> Column:
    """The ``ORDER`` characters up to each character of ``url``, with spaces before its start."""
    text = F.concat(F.lit(" " * (ORDER - 1)), url)
    return F.transform(F.sequence(F.lit(1), F.length(url)), lambda at: F.substring(text, at, F.lit(ORDER)))


def _gains(counted: DataFrame) -> DataFrame:
    """For each full run, what its last character adds to the difference of the log-likelihoods.

    ``counted`` holds every full run with its occurrences in allowed and in blocked URLs.
    Its shorter runs are its ends, so the estimates of all lengths follow from it.
    """
    counts = ("allow", "block")
    size = F.col("size")
    context = Window.partitionBy("size", F.substring("run", F.lit(1), size - 1))
    runs = stored(
        counted.select("*", F.explode(F.sequence(F.lit(1), F.lit(ORDER))).alias("size"))
        .groupBy("size", F.substring("run", F.lit(ORDER + 1) - size, size).alias("run"))
        .agg(*(F.sum(x).alias(x) for x in counts))
        .select("*", *(F.sum(x).over(context).alias(f"{x}_context") for x in counts)),
        "url-runs",
    )
    # Each context length moves the estimate of the shorter one as far as it was seen.
    mix = lambda x, lower: ((F.col(x) + lower * SMOOTHING) / (F.col(f"{x}_context") + SMOOTHING)).alias(f"{x}_likelihood")
    found = runs.where("size = 1").select("run", *(mix(x, F.lit(1 / ALPHABET)) for x in counts))
    for k in range(2, ORDER + 1):
        # A run ends as many longer ones as there are characters before it, so no key is hot.
        longer = runs.where(size == k).withColumn("end", F.substring("run", 2, k - 1))
        found = longer.join(found.withColumnRenamed("run", "end"), "end").select(
            "run", *(mix(x, F.col(f"{x}_likelihood")) for x in counts)
        )
    # Decimals add up to the same sum in any order.
    return found.select("run", (F.log("allow_likelihood") - F.log("block_likelihood")).cast("decimal(18,12)").alias("gain"))


def _differences(urls: DataFrame) -> DataFrame:
    """Log-likelihood under the allowed model less that under the blocked one, by character.

    URLs with a verdict in ``trains`` are counted; the others are judged, by ``row``.
    """
    runs = urls.where("length(url) > 0").select("row", "trains", F.length("url").alias("length"), F.explode(_full_runs(F.col("url"))).alias("run"))
    counted = stored(
        runs.groupBy("run").agg(
            F.count_if(F.col("trains") == "allow").alias("allow"),
            F.count_if(F.col("trains") == "block").alias("block"),
            F.count_if(F.col("trains").isNull()).alias("judged"),
        ),
        "url-run-counts",
    )
    least = (counted.agg(F.sum("judged")).first()[0] or 0) * COMMON
    gains = stored(_gains(counted).join(counted.where("judged > 0").select("run", (F.col("judged") > least).alias("common")), "run"), "url-gains")
    common, rare = F.broadcast(gains.where("common")), gains.where("not common")
    judged = runs.where("trains is null").drop("trains")
    return (
        judged.join(common, "run")
        .union(judged.join(common, "run", "left_anti").join(rare, "run"))
        .groupBy("row", "length")
        .agg(F.sum("gain").cast("double").alias("sum"))
        .select("row", (F.col("sum") / F.col("length")).alias("difference"))
    )


def _cut(known: DataFrame) -> float:
    """The difference from which on URLs are allowed: fewest errors, both verdicts weighing the same."""
    bins = known.groupBy(F.round("difference", 2).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")
    )
    rows = sorted(tuple(row) for row in bins.collect())  # a probability has a floor, so the bins are bounded
    allowed, blocked = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not allowed or not blocked:
        return 0.0
    best, cut, right, wrong, last = -1.0, 0.0, allowed, blocked, rows[0][0]
    for value, allow, block in rows:
        quality = right / allowed - wrong / blocked
        if quality > best:  # the middle between the neighbouring differences
            best, cut = quality, (last + value) / 2
        right, wrong, last = right - allow, wrong - block, value
    return cut


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``.

    Returns page_id, host, path, ``rule`` (null if none fits), ``verdict`` (allow or
    block) and ``difference``, the model's log-likelihood ratio by character (null where
    a rule decides). A null or empty URL has difference 0. If the rules allow nothing or
    block nothing in the whole table, there is no second model to compare with, and URLs
    without a rule are allowed unless all others are blocked. Further columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    calibrates = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION)) == 0
    ruled = stored(
        split.select(F.monotonically_increasing_id().alias("row"), "*", rule.alias("rule"), verdict.alias("verdict")), "ruled-urls"
    ).withColumn("trains", F.when(~calibrates, F.col("verdict")))
    known = ruled.where("verdict is not null")
    allowed, blocked = known.agg(F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")).first()
    if not allowed or not blocked:
        default = F.lit("block" if blocked else "allow")
        return ruled.select("page_id", "host", "path", "rule", F.coalesce("verdict", default).alias("verdict"), F.lit(None).cast("double").alias("difference"))
    judged = stored(ruled.join(_differences(ruled), "row", "left"), "judged-urls")
    cut = _cut(judged.where("verdict is not null and trains is null"))
    judged = judged.withColumn("difference", F.when(F.col("verdict").isNull(), F.coalesce("difference", F.lit(0.0))))
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("difference") >= cut, "allow").otherwise("block")).alias("verdict"),
        "difference",
    )
