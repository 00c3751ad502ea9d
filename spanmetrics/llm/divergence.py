"""How far the vocabulary of every source is from the other sources of its language.

The columns of term counts, one for each source, are kept as run lengths: the vocabulary is
put in an order in which terms of equal counts are neighbours, so that terms which have the
same counts in all sources are one run. Where the runs of two sources end cuts their columns
into stretches of constant probabilities; the divergence of a stretch is that of one term
times its length. A language's vocabulary is compared in bounded slices, whose sums add up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmetrics.llm.storage import stored
from spanmetrics.llm.words import slices

#: A term is a longest run of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")
LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200
#: Distinct count vectors that are compared at a time.
SLICE_BITS = 11
#: Terms of all groups that a task counts before it hands the sums on.
MOST_COUNTS = 1 << 19


def _probability(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), without rounding or overflow."""
    exact = lambda x: x.cast("decimal(20,0)")
    return 1 + F.call_function("div", (exact(count) + 1) * F.lit(SCALE).cast("decimal(10,0)"), exact(total) + exact(terms))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over neighbouring documents, given out whenever ``MOST_COUNTS`` terms are held."""
    occurrences: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def sums() -> Iterator[pa.RecordBatch]:
        for group, found in occurrences.items():
            lang, source = (pa.repeat(pa.scalar(x, pa.string()), len(found)) for x in group)
            terms = pa.array(found.keys(), pa.binary()).cast(pa.string())
            numbers = (pa.array(x, pa.int64()) for x in (found.values(), map(documents[group].__getitem__, found)))
            yield pa.RecordBatch.from_arrays([lang, source, terms, *numbers], names=["lang", "source", "term", "count", "documents"])

    for batch in slices(batches, "text"):
        for group, text in zip(zip(batch["lang"].to_pylist(), batch["source"].to_pylist()), batch["text"]):
            terms = TERM.findall(text.as_py().encode().lower())
            occurrences[group].update(terms)
            documents[group].update(set(terms))
        if sum(map(len, occurrences.values())) > MOST_COUNTS:
            yield from sums()
            occurrences.clear(), documents.clear()
    yield from sums()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, ``count`` (occurrences) and ``documents`` (that hold the term)."""
    return (
        docs.select("lang", "source", "text")
        .mapInArrow(_count, "lang string, source string, term string, count long, documents long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed distances of every two sources over one slice of a language's vocabulary a row."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            lang, groups, runs = row["lang"], row["groups"].flatten(), row["runs"].flatten()
            absent = groups.field("absent").to_numpy()
            names = groups.field("source")
            length = runs.field("terms").to_numpy()
            ends = np.cumsum(length)
            held = runs.field("counts").flatten()
            column = pc.index_in(held.field("source"), names).to_numpy()
            line = np.repeat(np.arange(len(runs)), pc.list_value_length(runs.field("counts")).to_numpy())
            value = held.field("p").to_numpy()
            columns = []
            for k, p in enumerate(absent):
                own = np.full(len(runs), p, np.int64)
                own[line[column == k]] = value[column == k]
                last = np.flatnonzero(np.append(own[1:] != own[:-1], True))  # where the runs of this source end
                columns.append((ends[last], own[last]))
            sums = np.zeros((len(absent), len(absent)), np.int64)
            for a, (a_ends, a_values) in enumerate(columns):
                for b, (b_ends, b_values) in enumerate(columns[:a]):
                    cut = np.union1d(a_ends, b_ends)
                    p, q = a_values[np.searchsorted(a_ends, cut)], b_values[np.searchsorted(b_ends, cut)]
                    square, width = (p - q) ** 2, np.diff(cut, prepend=0)
                    sums[a, b], sums[b, a] = (square // q * width).sum(), (square // p * width).sum()
            first, second = np.nonzero(~np.eye(len(absent), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang.to_pylist() * len(first), pa.string()), names.take(pa.array(first)), names.take(pa.array(second)), pa.array(sums[first, second])],
                names=["lang", "source", "item", "value"],
            )


def source_divergence(docs: DataFrame) -> DataFrame:
    """Chi-square-like distances between sources, and the terms by which each stands out.

    ``docs`` holds lang, source and text, where null counts as empty, and a row for each
    document. A language keeps the terms of ``LEAST_DOCUMENTS`` documents or more. Returns lang,
    source, part, item, value and rank. In part ``pair`` items are the other sources of the
    language, farthest first; in part ``term`` they are the terms that the source has more often
    than its language, up to rank ``TOP_TERMS``. Ties go to the item that is first in UTF-8.
    Sources without any term are compared like the others; repeated rows are documents of
    their own.
    """
    docs = docs.select(*(F.coalesce(F.col(x), F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = stored(term_counts(docs), "term-counts")
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("lang_count"))
    vocabulary = vocabulary.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents")
    kept = stored(counts.drop("documents").join(vocabulary, ["lang", "term"]), "kept-terms")

    terms = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    groups = (
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
        .select("lang", "source", zero("total"), zero("terms"), zero("lang_total"))
    )
    groups = stored(groups, "source-totals")
    scored = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term",
        _probability(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        _probability(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q"),
    )

    vectors = (
        scored.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p"))).alias("counts"))
        .groupBy("lang", "counts").agg(F.count("*").alias("terms"))
        .repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
        .withColumn("slice", F.shiftright(F.monotonically_increasing_id(), SLICE_BITS))
    )
    runs = vectors.groupBy("lang", "slice").agg(F.sort_array(F.collect_list(F.struct("counts", "terms"))).alias("runs"))
    absent = F.when(F.col("terms") > 0, _probability(F.lit(0), F.col("total"), F.col("terms"))).otherwise(F.lit(0).cast("bigint"))
    sources = groups.select("lang", "source", absent.alias("absent")).groupBy("lang").agg(F.collect_list(F.struct("source", "absent")).alias("groups"))
    compared = runs.join(sources, "lang").select("lang", "groups", "runs").mapInArrow(_compare, "lang string, source string, item string, value long")
    # Sources of a language without any kept term are all equally far from each other.
    none = groups.where("terms = 0").select("lang", "source")
    equal = none.join(none.withColumnRenamed("source", "item"), "lang").where("source <> item").select("lang", "source", "item", F.lit(0).cast("bigint").alias("value"))
    pairs = compared.union(equal).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    standing_out = scored.where("p > q").select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.expr("row_number() over (partition by lang, source order by value desc, item)")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked(pairs, "pair").union(ranked(standing_out, "term").where(F.col("rank") <= TOP_TERMS))
