"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmetrics.llm.storage import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (node, near) with the smallest of itself and its neighbours."""
    return links.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("near"), F.col("node")).toDF("node", "near"))
    return (
        both.join(_to_smallest(both), "node")
        .where("near > node")
        .select(F.col("near").alias("node"), F.col("low").alias("near"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    low = _to_smallest(links)
    moved = links.join(low, "node").where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
    return moved.union(low.select("node", F.col("low").alias("near"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has a link.

    ``links`` holds two id columns. Returns (node, component); an empty table
    gives an empty result, and links of a node to itself are ignored. Large-star
    and small-star steps alternate until every node points at its component's
    smallest id. Neighbours are only ever aggregated by minimum, so one node with
    links to a third of all rows is no problem; each round is written to shared
    storage.
    """
    a, b = links.columns[:2]
    now = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where("node <> near").distinct()
    now = stored(now, "links")
    mark = None
    while True:
        # The number of links and the sum of where they point stop changing only at the fixed point.
        found = now.agg(
            F.count("*"), F.sum(F.col("near").cast("decimal(38,0)")), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))
        ).first()
        if tuple(found) == mark or not found[0]:
            return now.select("node", F.col("near").alias("component"))
        mark = tuple(found)
        now = stored(_small_star(_large_star(now)), "links")
