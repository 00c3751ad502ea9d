"""Recurring-revenue reports: the two independent bridges agree and the bridge adds up."""

from __future__ import annotations

from decimal import Decimal

import pytest

from spanmetrics import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_independent_bridges_reconcile(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    rows = jobs.reconcile_mrr_bridges(spark, data_dir).collect()
    assert rows and all(r["ok"] for r in rows), [r.asDict() for r in rows if not r["ok"]]


def test_bridge_adds_up_to_closing_mrr(spark, sf001):
    rows = sorted(jobs.mrr_movement(spark, sf001).collect(), key=lambda r: r["month"])
    previous = Decimal("0")
    for r in rows:
        parts = r["new_mrr"] + r["reactivated_mrr"] + r["expansion_mrr"] + r["contraction_mrr"] + r["churned_mrr"]
        assert parts == r["net_mrr_change"]
        assert previous + r["net_mrr_change"] == r["closing_mrr"]
        previous = r["closing_mrr"]


def test_panel_has_one_row_per_account_month(spark, odd_dir):
    panel = jobs.account_month_panel(spark, odd_dir)
    assert panel.groupBy("restaurant_id", "month").count().where("count > 1").count() == 0
