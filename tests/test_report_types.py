"""Money columns keep their declared type, and reports survive groups without spread."""

from __future__ import annotations

import json

import pytest

from spanmetrics import jobs
from spanmetrics.plans.statistics import power_mde

MONEY_COLUMNS = {
    jobs.market_and_channel: ["gmv_eur"],
    jobs.pareto_concentration: ["gmv_eur"],
    jobs.top_share: ["gmv_eur"],
    jobs.monthly_growth: ["gmv_eur", "cumulative_gmv"],
    jobs.gmv_ytd: ["gmv_eur", "gmv_ytd_eur"],
    jobs.gmv_rolling_3m: ["gmv_eur", "gmv_3m_eur"],
}


@pytest.mark.parametrize("report", MONEY_COLUMNS, ids=lambda f: f.__name__)
def test_money_type(spark, odd_dir, report):
    types = dict(report(spark, odd_dir).dtypes)
    assert {types[c] for c in MONEY_COLUMNS[report]} == {"decimal(22,2)"}


def test_power_without_spread(spark):
    row = {"segment": "all", "metric": "tickets_30d", "n_control": 5, "n_treatment": 4, "sd_control": 0.0, "sd_treatment": 0.0,
           "mean_control": 0.0, "mean_treatment": 0.0}
    welch = spark.read.json(spark.sparkContext.parallelize([json.dumps(row)]))
    found = power_mde(welch).collect()
    assert len(found) == 1 and found[0].pooled_sd == 0 and found[0].power is None
