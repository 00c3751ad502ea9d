"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should appear the same, usually fractional, number of
times. Rounding each on its own would miss the source's target by chance;
pivotal rounding meets it. Two documents at a time exchange mass, at random but
without changing their expected words, until one of the two counts is whole. What
is left over goes on to the next document, and the single leftover of each block
of documents goes on to the next level of a reduction tree. A source misses its
target by less than one of its documents. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmetrics.llm.storage import stored

#: ``[^\x20\x09-\x0D]+`` is a word.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
BLOCK = 256


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with ``number``: their place from 0 by code point, null last.

    Ranges of sources are numbered side by side, so no task sorts them all.
    """
    ranged = stored(
        sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("slice", F.spark_partition_id()), "mix-sources"
    )
    before = {}
    total = 0
    for row in ranged.groupBy("slice").count().orderBy("slice").collect():  # one row for each partition
        before[row["slice"]] = total
        total += row["count"]
    offset = F.lit(0)
    if before:
        offset = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("slice"))
    place = F.expr("row_number() over (partition by slice order by source asc nulls last)")
    return ranged.withColumn("number", place - 1 + offset).drop("slice")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """``sources`` (source, source_size, ...) with ``target``, the words that the mix should take.

    The sources, by code point and null last, get the ``weights`` in turn and divide
    ``share`` times all words between them. No target exceeds ``most`` times its source;
    the excess goes to the others by weight.
    """
    numbered = stored(
        _numbered(sources).withColumn(
            "weight", F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("number"), F.lit(len(weights))).cast("int"))
        ),
        "mix-weights",
    )
    size, cap = F.col("source_size").cast("double"), F.col("source_size") * F.lit(most)
    words, weight = numbered.agg(F.sum(size), F.sum("weight")).first()
    level, full = (share * words / weight, 0) if words else (0.0, 0)
    while words:
        above = cap <= F.lit(level) * F.col("weight")
        now, capped, weight = numbered.agg(F.count_if(above), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).first()
        if now == full or not weight:
            break
        level, full = (share * words - (capped or 0.0)) / weight, now
    return numbered.withColumn("target", F.least(cap, F.lit(level) * F.col("weight"))).drop("weight", "number")


def _exchange(held: Column, item: Column) -> Column:
    """Both items after mass has moved between them; at least one is whole."""
    up, down = (1 - held["part"]) * held["size"], held["part"] * held["size"]
    gain, loss = item["part"] * item["size"], (1 - item["part"]) * item["size"]
    rise, fall = F.least(up, gain), F.least(down, loss)
    chance = F.pmod(F.xxhash64(held["doc_id"], item["doc_id"], held["size"], item["size"]), F.lit(1 << 40)) / float(1 << 40)
    rises = chance * (rise + fall) < fall
    first = F.when(rises, F.when(up <= gain, 1.0).otherwise(held["part"] + rise / held["size"])).otherwise(
        F.when(down <= loss, 0.0).otherwise(held["part"] - fall / held["size"])
    )
    second = F.when(rises, F.when(gain <= up, 0.0).otherwise(item["part"] - rise / item["size"])).otherwise(
        F.when(loss <= down, 1.0).otherwise(item["part"] + fall / item["size"])
    )
    return F.array(_item(held["doc_id"], held["size"], first), _item(item["doc_id"], item["size"], second))


def _item(doc_id: Column, size: Column, part: Column) -> Column:
    return F.struct(doc_id.alias("doc_id"), size.alias("size"), F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0)).alias("part"))


def _whole(item: Column) -> Column:
    return (item["part"] <= 0.0) | (item["part"] >= 1.0)


_ITEMS = "array<struct<doc_id:bigint,size:bigint,part:double>>"


def _rounded(items: Column) -> Column:
    """Fold the exchange over a block: ``done`` has the whole items, ``held`` at most one other."""

    def step(state: Column, item: Column) -> Column:
        both = F.when(F.size(state["held"]) == 0, F.array(item).cast(_ITEMS)).otherwise(
            _exchange(F.get(state["held"], 0), item).cast(_ITEMS)
        )
        return F.get(
            F.transform(
                F.array(both),
                lambda x: F.struct(
                    F.filter(x, lambda i: ~_whole(i)).alias("held"),
                    F.concat(state["done"], F.filter(x, _whole)).alias("done"),
                ),
            ),
            0,
        )

    empty = F.array().cast(_ITEMS)
    return F.aggregate(items, F.struct(empty.alias("held"), empty.alias("done")), step)


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """How often the mix takes each document.

    Returns a row for each row of ``docs``: doc_id, source, ``size`` (words; 0 for a null
    text), ``source_size``, ``target`` and ``copies``. A document without words is never
    taken. Reruns over the same rows agree. Further columns are not read.
    """
    sized = stored(
        docs.select(F.col("doc_id").cast("bigint"), "source", _size()),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    targets = stored(source_targets(sources, weights, share, most), "mix-targets")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    planned = (
        sized.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.doc_id", "d.source", "d.size", "t.source_size", "t.target", "t.n", ratio.alias("ratio"))
        .withColumn("base", F.floor(F.col("ratio") + 1e-12))
        .withColumn("part", F.greatest(F.col("ratio") - F.col("base"), F.lit(0.0)))
    )
    open_ = (F.col("size") > 0) & (F.col("part") > 1e-12)
    result = planned.where(~open_).select("doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("base")).otherwise(0).alias("copies"))
    same = ["source", "source_size", "target", "n", "base"]
    rest = planned.where(open_).select(*same, "doc_id", "size", "part")
    most_docs = targets.agg(F.max("n")).first()[0] or 0
    width = BLOCK
    while True:
        blocks = F.ceil(F.col("n") / width)
        folded = stored(
            rest.groupBy(*same, F.pmod(F.xxhash64("doc_id", "size", F.lit(width)), blocks).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("doc_id", "size", "part"))).alias("items"))
            .select(*same, _rounded(F.col("items").cast(_ITEMS)).alias("state")),
            "mix-blocks",
        )
        done = folded.select(*same, F.explode("state.done").alias("item"))
        held = folded.select(*same, F.explode("state.held").alias("item"))
        if width >= most_docs:  # one leftover for each source: chance decides
            chance = F.pmod(F.xxhash64("item.doc_id", "item.size"), F.lit(1 << 40)) / float(1 << 40)
            part = F.when(chance < F.col("item.part"), 1).otherwise(0)
            done = done.union(held.select(*same, F.struct("item.doc_id", "item.size", part.cast("double").alias("part")).alias("item")))
        result = result.union(
            done.select("item.doc_id", "source", "item.size", "source_size", "target", (F.col("base") + F.col("item.part")).cast("bigint"))
        )
        if width >= most_docs:
            return result
        rest = held.select(*same, "item.*")
        width *= BLOCK


def take_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed``, the result of ``mix_sources``, takes them.

    Rows alike in id, source and size are taken equally often: as often as the first of them.
    """
    keys = ["doc_id", "source", "size"]
    taken = mixed.where("copies > 0").groupBy(*keys).agg(F.max("copies").alias("copies"))
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"d.{key}").eqNullSafe(F.col(f"m.{key}"))
    # The rows travel whole, so their columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "source", _size())
    times = F.explode(F.sequence(F.lit(1), F.col("m.copies").cast("int"))).alias("time")
    return rows.alias("d").join(taken.alias("m"), same).select("d.row", times).select("row.*")
