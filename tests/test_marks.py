"""Rows of a large table that may share a key with a smaller one."""

from __future__ import annotations

from pyspark.sql import functions as F

from spanmetrics.operators.marks import MARKED, key_marks, with_marks


def test_no_row_with_a_known_key_is_missed_and_few_others_are_marked(spark):
    keys = spark.range(0, 50_000, 5).withColumnRenamed("id", "order_id")
    rows = spark.range(-50_000, 50_000).withColumnRenamed("id", "order_id")
    known = (F.col("order_id") >= 0) & (F.col("order_id") % 5 == 0)
    found = with_marks(rows, "order_id", key_marks(keys, "order_id")).agg(
        F.count("*").alias("n"), F.count_if(known & F.col(MARKED)).alias("hit"), F.count_if(~known & F.col(MARKED)).alias("extra")
    ).first()
    assert (found.n, found.hit) == (100_000, 10_000) and found.extra < 100


def test_nothing_is_marked_without_keys(spark):
    rows = spark.range(10)
    assert with_marks(rows, "id", key_marks(rows.limit(0), "id")).where(MARKED).count() == 0
