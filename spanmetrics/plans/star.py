"""The reporting schema: four dimension and four fact tables, and the keys between them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmetrics.sources.versions import new_folder, publish_next, published_parts

#: Fact table, its column, dimension table, and the column that holds the key there.
RELATIONSHIPS = (
    ("fact_order", "restaurant_id", "dim_restaurant", "restaurant_id"),
    ("fact_subscription", "restaurant_id", "dim_restaurant", "restaurant_id"),
    ("fact_support_ticket", "restaurant_id", "dim_restaurant", "restaurant_id"),
    ("fact_campaign_assignment", "restaurant_id", "dim_restaurant", "restaurant_id"),
    ("fact_order", "order_date", "dim_date", "date"),
    ("fact_support_ticket", "ticket_date", "dim_date", "date"),
    ("fact_subscription", "end_date", "dim_date", "date"),
    ("fact_subscription", "plan_id", "dim_plan", "plan_id"),
    ("fact_campaign_assignment", "campaign_id", "dim_campaign", "campaign_id"),
)


def publish_star(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write all tables and publish them together; the ones before stay valid until then."""
    folder = new_folder()
    for name, table in tables.items():
        writer = table.write.partitionBy("order_month") if name == "fact_order" else table.write
        writer.parquet(f"{root}/{folder}/{name}")
    publish_next(spark, root, {name: f"{root}/{folder}/{name}" for name in tables})
    return read_star(spark, root)


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table of the last published schema."""
    return {name: spark.read.parquet(path) for name, path in published_parts(spark, root)[1].items()}


def _check(tables: Mapping[str, DataFrame], fact: str, column: str, dimension: str, key: str) -> DataFrame:
    # Counted by value first, so a value that many rows share is one row in the join.
    values = tables[fact].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    known = tables[dimension].select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
    missing = F.col("known").isNull() & F.col("value").isNotNull()
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    return values.join(known, "value", "left").agg(
        total("rows").alias("fact_rows"),
        total(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_rows"),
        total(F.when(missing, F.col("rows"))).alias("unmatched_rows"),
        F.count_if(missing).alias("unmatched_keys"),
    ).select(
        F.lit(fact).alias("from_table"), F.lit(column).alias("from_column"), F.lit(dimension).alias("to_table"),
        "fact_rows", "null_rows", "unmatched_rows", "unmatched_keys",
    )


def check_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each relationship: rows of the fact table, those without a key, and those whose key is unknown."""
    return reduce(DataFrame.unionByName, [_check(tables, *relationship) for relationship in RELATIONSHIPS])
