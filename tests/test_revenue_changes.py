"""Causes of GMV changes, and bills with their corrections, on rows built for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from spanmetrics import jobs
from spanmetrics.plans.orders import gmv_drivers
from spanmetrics.plans.restatements import account_invoices
from spanmetrics.sources.raw import ORDER_RAW


def _month(m: int) -> dt.date:
    return dt.date(2025, m, 1)


def test_causes_of_each_change(spark):
    # Account, month and order value.
    orders = [(1, 1, 10), (1, 1, 20), (1, 2, 12), (1, 2, 12), (1, 2, 12), (2, 1, 5), (2, 3, 7), (3, 2, 100), (9, 3, 1)]
    completed = spark.createDataFrame([(a, _month(m), v) for a, m, v in orders], "restaurant_id long, order_month date, order_value_eur int")
    completed = completed.withColumn("order_value_eur", completed.order_value_eur.cast("decimal(12,2)"))
    accounts = spark.createDataFrame([(1, "DK"), (2, "DK"), (3, "UK")], "restaurant_id long, market string")
    found = {(r.month.month, r.market): tuple(map(float, r[2:])) for r in gmv_drivers(completed, accounts).collect()}
    # gmv, change, new, returned, lost, volume, order value
    assert found == {
        (1, "DK"): (35, 35, 35, 0, 0, 0, 0),
        (2, "DK"): (36, 1, 0, 0, -5, 15, -9),
        (3, "DK"): (7, -29, 0, 7, -36, 0, 0),
        (2, "UK"): (100, 100, 100, 0, 0, 0, 0),
        (3, "UK"): (0, -100, 0, 0, -100, 0, 0),
        (3, "UNKNOWN"): (1, 1, 1, 0, 0, 0, 0),
    }


def test_bills_correct_earlier_ones(spark):
    order = lambda i, account, day, value, status, loaded: (i, account, day, value, "app", "pickup", status, "f", loaded)
    at = lambda month, day=1, hour=3: dt.datetime(2025, month, day, hour)
    rows = [
        order(1, 1, "2025-01-05", "100", "completed", at(2)), order(2, 1, "2025-01-06", "50", "completed", at(2)),
        order(2, 1, "2025-01-06", "50", "refunded", at(3)), order(3, 1, "2025-01-07", "30", "completed", at(3)),  # January less 20, billed with February
        order(4, 1, "2025-02-07", "10", "completed", at(3, 2, 0)),  # loaded as February is billed: too late for that bill
        order(5, 2, "2025-01-07", "80", "completed", at(2)),  # not billable in January
        order(1, 1, "2025-01-05", "100", "cancelled", at(5)),  # after the spell's end
    ]
    active = spark.createDataFrame(
        [(7, 1, _month(1), "P", 20.0, _month(1)), (7, 1, _month(2), "P", 20.0, _month(1)), (8, 2, _month(2), "old", 9.5, _month(2))],
        "subscription_id long, restaurant_id long, month date, plan_id string, mrr_eur double, start_date date",
    )
    plans = spark.createDataFrame([("P", 0.1)], "plan_id string, commission_rate double")
    found = {(r.month.month, r.restaurant_id): tuple(map(float, r[2:])) for r in account_invoices(spark.createDataFrame(rows, ORDER_RAW), active, plans).collect()}
    expected = {(1, 1): (20, 15, 0, 35), (2, 1): (20, 0, -2, 18), (3, 1): (0, 0, 1, 1), (4, 1): (0, 0, -10, -10), (2, 2): (9.5, 0, 0, 9.5)}
    assert set(found) == set(expected)
    for key, row in expected.items():
        assert found[key] == pytest.approx(row)


def test_laws_on_whole_tables(spark, odd_dir):
    volume = {r.month: r.gmv_eur for r in jobs.monthly_volume(spark, odd_dir).collect()}
    drivers = jobs.gmv_drivers(spark, odd_dir).collect()
    for r in drivers:
        parts = (r.new_eur, r.returned_eur, r.lost_eur, r.volume_eur, r.order_value_eur)
        assert sum(map(float, parts)) == pytest.approx(float(r.change_eur), abs=1e-6)
    assert {m: sum(r.gmv_eur for r in drivers if r.month == m) for m in volume} == volume
    billed = sum(r.commission_eur + r.corrections_eur for r in jobs.account_invoices(spark, odd_dir).collect())
    assert billed == pytest.approx(sum(r.commission_revenue_eur for r in jobs.total_revenue(spark, odd_dir).collect()))
    first = next(r for r in jobs.uplift_over_time(spark, odd_dir).collect() if r.period == 0)
    same = jobs.welch_test(spark, odd_dir).where("segment = 'all' and metric = 'orders_30d'").first()
    for name in ("n_control", "n_treatment", "mean_control", "mean_treatment", "diff", "uplift_pct", "ci_low", "ci_high", "p"):
        assert first[name] == pytest.approx(same[name])
