"""Monthly volume from the order stream: late rows, corrections, copies, restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spanmetrics import jobs, streaming
from spanmetrics.plans.cleaning import clean_orders
from spanmetrics.plans.orders import monthly_volume
from spanmetrics.session import shared_run_folder
from spanmetrics.sources.raw import ORDER_RAW


def _order(i: int, account: int, day: str, value: str | None, status: str, month: int) -> tuple:
    return (i, account, day, value, "app", "pickup", status, f"orders_{month}.csv", dt.datetime(2025, month, 1, 3))


# Made up for the test, one list for each file.
FILES = [
    [_order(1, 10, "2025-01-05", "10", "completed", 2), _order(2, 10, "2025-01-06", "20,5", "completed", 2), _order(3, 11, "2025-01-07", "5", "completed", 2)],
    [_order(2, 10, "2025-01-06", "20,5", "refunded", 3), _order(4, 12, "2025-01-31", "7", " Completed", 3), _order(5, 12, "2025-02-01", "1", "completed", 3)],
    [_order(1, 10, "2025-01-05", "10", "completed", 2), _order(3, 11, "2025-02-30", "5", "completed", 4), _order(5, 12, "2025-02-01", "1", "cancelled", 4)],
    [_order(4, 12, "2025-03-31", "7", "completed", 5), _order(3, 11, "2025-01-07", "5", "completed", 2)],
]


def test_every_file_updates_the_months_it_touches(spark):
    landing, work = (shared_run_folder(spark, name) for name in ("landing", "volume"))
    seen = []
    for rows in FILES:
        spark.createDataFrame(rows, ORDER_RAW).coalesce(1).write.mode("append").parquet(landing)
        seen += rows
        found = jobs.landed_monthly_volume(spark, landing, work)  # each run resumes from the checkpoint
        completed = clean_orders(spark.createDataFrame(seen, ORDER_RAW)).where("is_completed = 1")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, monthly_volume(completed).collect()))
    assert jobs.landed_monthly_volume(spark, landing, work).count() == 2  # nothing new landed


def test_replayed_batch_counts_once(spark):
    from spanmetrics.streaming import volume

    folder = shared_run_folder(spark, "volume")
    change = spark.createDataFrame([(dt.date(2025, 1, 1), 10, 2, 9)], "month date, restaurant_id long, orders long, gmv_eur int").withColumn("gmv_eur", F.col("gmv_eur").cast(volume.MONEY))
    for version in (0, 1, 1):
        volume._add_changes(spark, folder, change, version)
    assert [(r.orders, float(r.gmv_eur), r.accounts_with_orders) for r in streaming.current_monthly_volume(spark, folder).collect()] == [(4, 18.0, 1)]
