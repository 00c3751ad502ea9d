"""Restated months against their SQL statement and the laws that tie them to monthly volume."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from spanmetrics import jobs
from spanmetrics.plans.restatements import GMV_RESTATEMENTS_SQL, gmv_restatements
from spanmetrics.sources.raw import ORDER_RAW


def test_late_rows_refunds_and_moved_orders(spark):
    at = lambda month, minute=0: dt.datetime(2025, month, 1, 3, minute)
    order = lambda i, day, value, status, month, minute=0: (i, 10, day, value, "app", "pickup", status, f"orders_{month}.csv", at(month, minute))
    # Made up for the test.
    rows = [
        order(1, "2025-01-05", "10", "completed", 2), order(2, "2025-01-06", "20,50", "Completed ", 2, 5), order(3, "2025-01-07", "5", "cancelled", 2),
        order(2, "2025-01-06", "20,50", "refunded", 3), order(4, "2025-01-31", "7", "completed", 3), order(5, "2025-02-01", "1", "cancelled", 3),
        order(1, "2025-02-05", "10", "completed", 4), order(4, "2025-01-32", "7", "completed", 4), order(6, "2025-03-01", None, "completed", 4),
        # Replaced within one load: its first version never counted, so April is never listed.
        order(7, "2025-04-01", "9", "completed", 4), order(7, "2025-02-02", "9", "completed", 4, 9),
    ]
    raw = spark.createDataFrame(rows + rows[:4], ORDER_RAW)
    found = {(r.as_of.month, r.month.month): (r.orders, float(r.gmv_eur), float(r.restated_eur)) for r in gmv_restatements(raw).collect()}
    assert found == {
        (2, 1): (2, 30.5, 30.5),
        (3, 1): (2, 17.0, -13.5), (3, 2): (0, 0.0, 0.0),
        (4, 1): (0, 0.0, -17.0), (4, 2): (2, 19.0, 19.0),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equal_to_cleaning_at_every_load(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = jobs.gmv_restatements(spark, data_dir).orderBy("as_of", "month").collect()
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW order_raw AS FROM '{data_dir}/order_raw.parquet'")
        assert [tuple(r) for r in found] == db.sql(f"{GMV_RESTATEMENTS_SQL} ORDER BY as_of, month").fetchall()
    last = max(r.as_of for r in found)
    volume = {r.month: (r.orders, r.gmv_eur) for r in jobs.monthly_volume(spark, data_dir).collect()}
    assert {r.month: (r.orders, r.gmv_eur) for r in found if r.as_of == last and r.orders} == volume
    for month, (_, gmv) in volume.items():
        assert sum(r.restated_eur for r in found if r.month == month) == gmv
