"""Distributed positions, NTILE and text parsing against brute-force versions on built rows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from spanmetrics.functions import text as tx
from spanmetrics.operators.dedupe import keep_first
from spanmetrics.operators.ranking import global_positions, ntile_of_position


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(400):
        # One hot group holds most rows; a NULL group and repeated scores are included on purpose.
        group = "hot" if i % 3 else rng.choice(["a", "b", None])
        score = rng.choice([1.0, 2.0, 2.0, 3.5, None]) if i % 7 else 2.0
        rows.append((i, group, score, rng.randint(-5, 20)))
    return rows


def test_global_positions_match_row_number(spark):
    df = spark.createDataFrame(_rows(), "id int, grp string, score double, amount int").repartition(5)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = global_positions(df, order, group_cols=["grp"], sum_cols=["amount"])
    w = Window.partitionBy("grp").orderBy(*order)
    whole = Window.partitionBy("grp")
    want = df.select(
        "id",
        (F.row_number().over(w) - 1).alias("position"),
        F.count(F.lit(1)).over(whole).alias("group_size"),
        F.coalesce(F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_amount"),
        F.sum("amount").over(whole).alias("total_amount"),
    )
    cols = ["id", "position", "group_size", "before_amount", "total_amount"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_ntile_matches_sql_ntile(spark):
    df = spark.range(0, 103).withColumnRenamed("id", "v")
    positioned = global_positions(df, [F.col("v").asc()])
    got = positioned.select("v", ntile_of_position(F.col("position"), F.col("group_size"), 10).alias("bucket"))
    want = df.select("v", F.ntile(10).over(Window.orderBy("v")).alias("bucket"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_keep_first_takes_latest_then_greatest(spark):
    df = spark.createDataFrame(
        [(1, 1, "completed"), (1, 2, "cancelled"), (1, 2, "refunded"), (2, 5, None), (2, 5, "completed")],
        "k int, t int, status string",
    )
    kept = keep_first(df, ["k"], [F.col("t").desc(), F.col("status").desc_nulls_last()])
    assert sorted(map(tuple, kept.collect())) == [(1, 2, "refunded"), (2, 5, "completed")]


def test_parse_money_and_dates(spark):
    df = spark.createDataFrame(
        [(" 79.20 ", "2025-02-28"), ("79,20 EUR", "2025-02-30"), ("abc", "28/02/2025"), (None, None)],
        "m string, d string",
    )
    got = df.select(tx.parse_money("m").alias("m"), tx.parse_iso_date("d").alias("d"), tx.parse_mixed_date("d").alias("x"))
    rows = [tuple(r) for r in got.collect()]
    assert [r[0] for r in rows] == [Decimal("79.20"), Decimal("79.20"), None, None]
    assert [r[1] is None for r in rows] == [False, True, True, True]
    assert [r[2] is None for r in rows] == [False, True, False, True]
