"""What reports derive from all orders is derived once, and fits read stored rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from test_report_values import TABLES

from spanmetrics import jobs
from spanmetrics.plans import cleaning as cl
from spanmetrics.plans import layer, models, segments
from spanmetrics.plans.tables import Tables
from spanmetrics.sources.raw import RAW_SCHEMAS


@pytest.fixture(scope="module")
def business(spark) -> str:
    """The made-up business of the report tests, with an order of unknown channel and an unreadable one."""
    folder, loaded = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.datetime(2025, 4, 1)
    more = [(id, 1, "2025-03-05", value, None, "delivery", "completed", "orders_2025-03.csv", loaded) for id, value in ((20, "12"), (21, "?"))]
    for name, rows in (TABLES | {"order_raw": TABLES["order_raw"] + more}).items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _plan(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_segment_inputs_do_not_clean_the_orders_again(spark, business):
    t = Tables(spark, business)
    found = jobs._segment_features(t)
    assert not any("order_raw" in file for df in (found, t.features) for file in df.inputFiles())


def test_shares_by_account_count_only_completed_orders_with_a_known_channel(spark, business):
    t = Tables(spark, business)
    share = lambda column, value: F.coalesce(F.avg((F.col(column) == value).cast("double")), F.lit(0.0))
    expected = t.completed_orders.groupBy("restaurant_id").agg(share("order_channel", "app").alias("app"), share("fulfilment_type", "delivery").alias("delivery"))
    found = jobs.segment_features(spark, business).join(expected, "restaurant_id").collect()
    assert found and all((r.pct_app, r.pct_delivery) == (r.app, r.delivery) for r in found)


def test_layer_hands_out_its_shared_tables(spark, business):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/clean"
    layer.build_clean_layer(spark, business, root)
    derived = Tables(spark, root).features
    layer.add_shared_tables(spark, root)
    t = Tables(spark, root)
    for name in ("order_activity", "features", "experiment"):
        assert all(t.stored[name] in file for file in getattr(t, name).inputFiles())
    assert t.features.count() == derived.count() and t.features.exceptAll(derived).count() == 0


def test_null_cells_of_orders_are_counted_before_the_shuffle(spark, business):
    raw = Tables(spark, business).raw("order_raw")
    nulls = sum((F.col(c).isNull().cast("int") for c in cl.CLEAN_ORDER_COLUMNS), F.lit(0))
    totals = lambda df, cells: df.agg(F.count("*"), F.sum(cells)).first()
    assert totals(cl.order_null_cells(raw), F.col("null_cells")) == totals(cl.clean_orders(raw), nulls)


def test_clusterings_at_rest_leave_the_passes(spark, monkeypatch):
    centres, add = [], segments.array_sum
    monkeypatch.setattr(segments, "array_sum", lambda rows, work, shape: centres.append(shape[0]) or add(rows, work, shape))
    monkeypatch.setattr(segments, "START_ROWS", 40)  # so that the starts still have to move
    rows = spark.range(600).select(F.col("id").alias("restaurant_id"), *(F.rand(seed).alias(f"x{seed}") for seed in (1, 2))).localCheckpoint()
    found = segments.fit_centres(rows, ["x1", "x2"], [2, 5], starts=3)
    assert {k: len(c) for k, c in found.items()} == {2: 2, 5: 5}
    assert centres[0] == 21 and centres == sorted(centres, reverse=True) and centres[-1] < 21


def test_folds_of_the_churn_model_read_stored_rows(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(models, "fit_churn_model", lambda rows: plans.append(_plan(rows)) or (None, rows, [], {}))
    monkeypatch.setattr(models, "_scores", lambda model, rows: rows.withColumn("score", F.col("restaurant_id") / 100))
    measure = models.ranking_metrics
    monkeypatch.setattr(models, "ranking_metrics", lambda scores: plans.append(_plan(scores)) or measure(scores))
    # Accounts made up for the test: the higher the id, the likelier its churn.
    rows = spark.createDataFrame([(i, dt.date(2026, 1, 1), int(i >= 20), True) for i in range(40)], "restaurant_id long, month date, label int, is_train boolean")
    assert [r.auc for r in models.churn_cv_auc(rows, folds=2).collect()] == [1.0, 1.0]
    assert len(plans) == 4 and not any("MapInPandas" in plan or "Join" in plan for plan in plans)
    assert all(plan.startswith("LogicalRDD") for plan in plans[1::2])
