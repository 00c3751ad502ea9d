"""The reporting schema: keys without a match, one set of tables for readers, and reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from spanmetrics import jobs
from spanmetrics.plans import star
from spanmetrics.session import shared_run_folder

DAY = dt.date(2025, 3, 7)


def _tables(spark, orders: list[tuple]) -> dict:
    frame = spark.createDataFrame
    none = lambda schema: frame([], schema)
    return {
        "dim_restaurant": frame([(1,), (2,)], "restaurant_id long"),
        "dim_plan": frame([("PLN-1",)], "plan_id string"),
        "dim_campaign": none("campaign_id string"),
        "dim_date": frame([(DAY,)], "date date"),
        "fact_order": frame([(*row, DAY.replace(day=1)) for row in orders], "restaurant_id long, order_date date, order_month date"),
        "fact_subscription": frame([(1, "PLN-1", None), (3, "pln-1", DAY), (3, "PLN-9", None)], "restaurant_id long, plan_id string, end_date date"),
        "fact_support_ticket": none("restaurant_id long, ticket_date date"),
        "fact_campaign_assignment": frame([("CMP-1", 2)], "campaign_id string, restaurant_id long"),
    }


def test_relationships_and_rerun(spark):
    root = shared_run_folder(spark, "star")
    star.publish_star(spark, _tables(spark, [(1, DAY)]), root)
    before = star.read_star(spark, root)
    orders = [(1, DAY), (9, DAY), (9, DAY), (8, dt.date(2030, 1, 1)), (None, None)]
    published = star.publish_star(spark, _tables(spark, orders), root)
    assert published["fact_order"].count() == 5
    assert before["fact_order"].count() == 1  # a reader that began earlier keeps its set
    found = {tuple(r)[:2]: tuple(r)[2:] for r in star.check_relationships(published).collect()}
    assert found == {
        ("fact_order", "restaurant_id"): ("dim_restaurant", 5, 1, 3, 2),
        ("fact_order", "order_date"): ("dim_date", 5, 1, 1, 1),
        ("fact_subscription", "restaurant_id"): ("dim_restaurant", 3, 0, 2, 1),
        ("fact_subscription", "plan_id"): ("dim_plan", 3, 0, 2, 2),
        ("fact_subscription", "end_date"): ("dim_date", 3, 2, 0, 0),
        ("fact_support_ticket", "restaurant_id"): ("dim_restaurant", 0, 0, 0, 0),
        ("fact_support_ticket", "ticket_date"): ("dim_date", 0, 0, 0, 0),
        ("fact_campaign_assignment", "restaurant_id"): ("dim_restaurant", 1, 0, 0, 0),
        ("fact_campaign_assignment", "campaign_id"): ("dim_campaign", 1, 0, 1, 1),
    }


def test_interrupted_write_changes_nothing(spark):
    root = shared_run_folder(spark, "star")
    star.publish_star(spark, _tables(spark, [(1, DAY)]), root)
    broken = _tables(spark, [(1, DAY), (2, DAY)])
    broken["fact_campaign_assignment"] = broken["fact_campaign_assignment"].selectExpr("assert_true(restaurant_id > 5) as campaign_id", "restaurant_id")
    with pytest.raises(Exception, match="restaurant_id"):
        star.publish_star(spark, broken, root)
    assert star.read_star(spark, root)["fact_order"].count() == 1


def test_whole_schema(spark, odd_dir):
    root = shared_run_folder(spark, "star")
    report = {(r.from_table, r.from_column): r for r in jobs.star_schema(spark, odd_dir, root).collect()}
    assert len(report) == 9
    tables = star.read_star(spark, root)
    assert report["fact_order", "restaurant_id"].fact_rows == tables["fact_order"].count() == jobs.clean_orders(spark, odd_dir).count()
    assert report["fact_order", "restaurant_id"].unmatched_rows == jobs.orphan_orders(spark, odd_dir).first()[0]
    days = {r.date: r for r in tables["dim_date"].collect()}
    assert len(days) == 608
    day = days[DAY]  # a Friday
    assert (day.year, day.quarter, day.month_number, day.month_name, day.year_month) == (2025, "Q1", 3, "March", "2025-03")
    assert (day.month_start, day.day_of_week, day.is_weekend) == (dt.date(2025, 3, 1), 5, 1)
