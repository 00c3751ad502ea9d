"""Raw values outside the known codes, on rows built for the test."""

from __future__ import annotations

import duckdb
import pytest

from spanmetrics import jobs
from spanmetrics.plans.quality import unmapped_values


def test_case_padding_nulls_and_references(spark):
    frame = spark.createDataFrame
    raw = {
        "restaurant_raw": frame([(" dk ",), ("united kingdom",), ("Atlantis",), ("ATLANTIS ",), (None,)], "market string"),
        "order_raw": frame([(" Completed", "app", "drone"), ("lost", "WEB", "Pickup")], "order_status string, order_channel string, fulfilment_type string"),
        "subscription_raw": frame([("churn", " PLN-1"), ("paused", "pln-1"), ("active", "")], "end_type string, plan_id string"),
        "assignment_raw": frame([("CMP-1 ",), ("CMP-2",)], "campaign_id string"),
        "plan_raw": frame([("PLN-1 ",)], "plan_id string"),
        "campaign_raw": frame([("CMP-1",)], "campaign_id string"),
    }
    assert sorted(map(tuple, unmapped_values(raw).collect())) == [
        ("assignment_raw", "campaign_id", "CMP-2", 1),
        ("order_raw", "fulfilment_type", "drone", 1),
        ("order_raw", "order_status", "lost", 1),
        ("restaurant_raw", "market", "", 1),
        ("restaurant_raw", "market", "atlantis", 2),
        ("subscription_raw", "end_type", "paused", 1),
        ("subscription_raw", "plan_id", "", 1),
        ("subscription_raw", "plan_id", "pln-1", 1),
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_plans_without_a_price(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = jobs.unmapped_values(spark, data_dir).where("column_name = 'plan_id'").collect()
    with duckdb.connect() as db:
        expected = db.sql(
            f"SELECT trim(plan_id) AS id, count(*) FROM '{data_dir}/subscription_raw.parquet' "
            f"WHERE trim(plan_id) NOT IN (SELECT trim(plan_id) FROM '{data_dir}/plan_raw.parquet') GROUP BY id ORDER BY id"
        ).fetchall()
    assert sorted((r.value, r.rows) for r in found) == expected
