"""Stored clean tables: quarantine, reruns, counts on the way, and reports that read them."""

from __future__ import annotations

import csv
import datetime as dt
import os

from spanmetrics import jobs
from spanmetrics.plans import layer
from spanmetrics.plans.cleaning import clean_orders, flag_orders
from spanmetrics.plans.tables import Tables
from spanmetrics.session import shared_run_folder
from spanmetrics.sources import sinks
from spanmetrics.sources.raw import ORDER_RAW

LOADED = dt.datetime(2025, 3, 1, 3)


def _order(i: int, day: str, value: str | None) -> tuple:
    return (i, 10, day, value, "app", "delivery", "completed", "orders.csv", LOADED)


def test_rerun_replaces_and_keeps_no_stale_month(spark):
    root = shared_run_folder(spark, "orders")
    frame = lambda *rows: spark.createDataFrame(rows, ORDER_RAW)
    first = sinks.store_flagged(flag_orders(frame(_order(1, "2025-02-03", "20"), _order(2, "2025-01-32", "20"))), root, ("order_month",))
    second = sinks.store_flagged(flag_orders(frame(_order(1, "2025-03-03", "20"), _order(3, "2025-03-04", None))), root, ("order_month",))
    assert [r.order_month for r in first.collect()] == [dt.date(2025, 2, 1)]
    assert [r.order_month for r in second.collect()] == [dt.date(2025, 3, 1)]
    assert second.columns == clean_orders(frame()).columns
    assert {r.state for r in sinks.read_stored(spark, root).select("state").distinct().collect()} == {"clean", "quarantine"}


def test_quarantine_keeps_the_raw_text(spark):
    path = shared_run_folder(spark, "orders") + "/written"
    flagged = flag_orders(spark.createDataFrame([_order(1, "2025-02-03", " 7,5 EUR"), _order(2, "2025-01-32", " 7,5 EUR")], ORDER_RAW))
    sinks.write_flagged(flagged, path, ("order_month",))
    assert [tuple(r) for r in sinks.read_quarantine(flagged, path).collect()] == [(*_order(2, "2025-01-32", " 7,5 EUR"), "order_date_unparsed")]


def test_report_counts_and_layer_equal_fresh_cleaning(spark, odd_dir):
    root = shared_run_folder(spark, "layer")
    report = {r.table_name: r for r in layer.build_clean_layer(spark, odd_dir, root).collect()}
    fresh, stored = Tables(spark, odd_dir), Tables(spark, root)
    for name, flagged in fresh.flagged().items():
        table = getattr(stored, {"subscriptions": "spells"}.get(name, name))
        r = report[name]
        assert (r.rows_in, r.rows_out, r.rows_quarantined) == (flagged.rows.count(), table.count(), flagged.quarantine.count())
        assert r.rows_in == r.rows_duplicate + r.rows_quarantined + r.rows_out
        assert table.exceptAll(flagged.clean).count() == 0
    orders = report["orders"]
    assert orders.distinct_statuses == fresh.raw("order_raw").where("order_status is not null").select("order_status").distinct().count()
    assert orders.completed_share == fresh.completed_orders.count() / orders.rows_out
    assert report["tickets"].completed_share is None
    for job in (jobs.mrr_movement, jobs.monthly_volume, jobs.orphan_spells, jobs.quality_rule_violations):
        assert sorted(map(str, job(spark, root).collect())) == sorted(map(str, job(spark, odd_dir).collect()))


def test_folder_of_monthly_files(spark, tmp_path):
    header = ORDER_RAW.names[:7]
    for month, rows in {"2025-01": [_order(1, "2025-01-03", "20")], "2025-02": [_order(2, "2025-02-03", "5,50"), _order(3, "", "1")]}.items():
        with open(tmp_path / f"orders_{month}.csv", "w", newline="") as file:
            csv.writer(file).writerows([header, *(row[:7] for row in rows)])
    root = shared_run_folder(spark, "orders")
    found = jobs.clean_orders(spark, "", root, order_files=str(tmp_path)).orderBy("order_id").collect()
    assert [(r.order_id, float(r.order_value_eur), r.source_file) for r in found] == [(1, 20.0, "orders_2025-01.csv"), (2, 5.5, "orders_2025-02.csv")]


def test_export_lists_what_it_wrote(spark, odd_dir):
    names = ["order_quality", "campaign_coverage", "pareto_concentration"]
    found = {(r.result, r.format): r for r in jobs.export_results(spark, odd_dir, names=names).collect()}
    assert set(found) == {(name, form) for name in names for form in ("csv", "json")}
    for name in names:
        assert found[name, "csv"].rows == found[name, "json"].rows == getattr(jobs, name)(spark, odd_dir).count()
        assert any(file.endswith(".csv") for file in os.listdir(found[name, "csv"].path.removeprefix("file:")))
    assert {"mrr_movement", "feature_panel", "order_file_upsert"} & set(jobs.named_results()) == {"mrr_movement"}
