"""Merging order files into the stored table: corrections, copies, quarantine, replays."""

from __future__ import annotations

import datetime as dt
import tempfile

from spanmetrics import jobs, streaming
from spanmetrics.plans.cleaning import clean_orders
from spanmetrics.sources.raw import ORDER_RAW


def _t(day: int, hour: int = 3) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


# Order rows built for the test: a correction, an exact copy and a correction that no longer parses.
FIRST = [
    (1, 10, "2025-02-03", "20.00", "app", "delivery", "completed", "orders_2025-02.csv", _t(1)),
    (2, 11, "2025-02-04", "15,50 EUR", "web", "pickup", "Completed", "orders_2025-02.csv", _t(1)),
    (3, 12, "2025-02-05", "9.99", "app", "delivery", "completed", "orders_2025-02.csv", _t(1)),
]
SECOND = [
    (1, 10, "2025-02-03", "20.00", "app", "delivery", "refunded", "orders_2025-03.csv", _t(2)),
    (2, 11, "2025-02-04", "15,50 EUR", "web", "pickup", "Completed", "orders_2025-02.csv", _t(1)),
    (3, 12, "2025-02-31", "9.99", "app", "delivery", "completed", "orders_2025-03.csv", _t(2)),
    (4, 13, "2025-03-01", "30", "web", "delivery", "completed", "orders_2025-03.csv", _t(2)),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, ORDER_RAW)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merges_equal_batch_cleaning(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    streaming.merge_into(spark, table, _frame(spark, FIRST))
    streaming.merge_into(spark, table, _frame(spark, SECOND))
    merged = streaming.current_clean_orders(spark, table)
    assert _rows(merged) == _rows(clean_orders(_frame(spark, FIRST + SECOND)))
    by_id = {r["order_id"]: r for r in merged.collect()}
    assert by_id[1]["order_status"] == "refunded" and by_id[1]["is_completed"] == 0
    assert 3 not in by_id  # its latest version has an impossible date


def test_merging_a_file_twice_changes_nothing(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    streaming.merge_into(spark, table, _frame(spark, FIRST + SECOND))
    once = _rows(streaming.current_clean_orders(spark, table))
    streaming.merge_into(spark, table, _frame(spark, SECOND))
    assert _rows(streaming.current_clean_orders(spark, table)) == once


def test_replayed_batch_version_is_rewritten_not_added(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    streaming.merge_into(spark, table, _frame(spark, FIRST), version=0)
    streaming.merge_into(spark, table, _frame(spark, SECOND), version=1)
    streaming.merge_into(spark, table, _frame(spark, SECOND), version=1)
    assert _rows(streaming.current_clean_orders(spark, table)) == _rows(clean_orders(_frame(spark, FIRST + SECOND)))


def test_file_upsert_over_odd_tables_equals_clean_orders(spark, odd_dir):
    merged = jobs.order_file_upsert(spark, odd_dir)
    batch = jobs.clean_orders(spark, odd_dir).drop("order_channel", "fulfilment_type")
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0


def test_merge_leaves_other_months_as_they_are(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    january = (7, 10, "2025-01-03", "20.00", "app", "delivery", "completed", "orders_2025-02.csv", _t(1))
    streaming.merge_into(spark, table, _frame(spark, [*FIRST, january]))
    files = lambda: {r[0] for r in streaming.stored_orders(spark, table).select("_metadata.file_path").distinct().collect()}
    before = files()
    moved = (1, 10, "2025-04-03", "20.00", "app", "delivery", "completed", "orders_2025-04.csv", _t(4))
    streaming.merge_into(spark, table, _frame(spark, [moved]))
    assert len(before & files()) == 1  # January's; order 1 left February
    assert _rows(streaming.current_clean_orders(spark, table)) == _rows(clean_orders(_frame(spark, [*FIRST, january, moved])))
    assert [r.order_id for r in streaming.current_clean_orders(spark, table, ["2025-04"]).collect()] == [1]


def test_unfinished_version_is_ignored(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    streaming.merge_into(spark, table, _frame(spark, FIRST))
    # As if a later merge had been lost after writing only a part of its rows.
    _frame(spark, FIRST[:1]).write.parquet(f"{table}/data-lost")
    streaming.merge_into(spark, table, _frame(spark, SECOND))
    assert _rows(streaming.current_clean_orders(spark, table)) == _rows(clean_orders(_frame(spark, FIRST + SECOND)))


def test_merge_shuffles_no_stored_order_that_the_file_does_not_name(spark, monkeypatch):
    from spanmetrics.streaming import orders

    compared = []
    latest = orders.keep_first
    monkeypatch.setattr(orders, "keep_first", lambda rows, *by: compared.append(rows.count()) or latest(rows, *by))
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    streaming.merge_into(spark, table, _frame(spark, FIRST))
    streaming.merge_into(spark, table, _frame(spark, SECOND[:1]))
    assert compared == [3, 2]  # both versions of order 1


def test_a_few_corrections_leave_a_stored_month_as_it_is(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    # Orders made up for the test: one of twenty is corrected, and corrected again.
    row = lambda i, status, day: (i, 10, "2025-02-03", "20.00", "app", "delivery", status, "orders.csv", _t(day))
    first, second, third = [row(i, "completed", 1) for i in range(20)], [row(5, "refunded", 2), row(20, "completed", 2)], [row(5, "cancelled", 3)]
    streaming.merge_into(spark, table, _frame(spark, first))
    files = lambda: {r[0] for r in streaming.stored_orders(spark, table).select("_metadata.file_path").distinct().collect()}
    before = files()
    streaming.merge_into(spark, table, _frame(spark, second))
    assert before < files()
    for rows in (third, second, third):  # the last two come again
        streaming.merge_into(spark, table, _frame(spark, rows))
        assert _rows(streaming.current_clean_orders(spark, table)) == _rows(clean_orders(_frame(spark, first + second + third)))
