"""Experiment statistics against pandas and numpy on the experiment dataset."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanmetrics import jobs
from spanmetrics.functions import distributions as dist
from spanmetrics.plans import statistics

METRICS = ["orders_30d", "gmv_30d", "tickets_30d"]


@pytest.fixture(scope="module")
def dataset(spark, sf001):
    return jobs.experiment_dataset(spark, sf001).where("complete_30d = 1").toPandas()


def test_arm_medians_equal_pandas(spark, sf001, dataset):
    got = {(r["metric"], r["assignment_group"]): r["median"] for r in jobs.arm_medians(spark, sf001).collect()}
    for metric in METRICS:
        for arm, values in dataset.groupby("assignment_group")[metric]:
            assert math.isclose(got[(metric, arm)], float(values.astype(float).median()), rel_tol=1e-12)


def test_welch_overall_equals_numpy(spark, sf001, dataset):
    rows = {r["metric"]: r for r in jobs.welch_test(spark, sf001).where("segment = 'all'").collect()}
    for metric in METRICS:
        c = dataset.loc[dataset.assignment_group == "control", metric].astype(float).to_numpy()
        t = dataset.loc[dataset.assignment_group == "treatment", metric].astype(float).to_numpy()
        vc, vt = c.var(ddof=1) / len(c), t.var(ddof=1) / len(t)
        se = math.sqrt(vc + vt)
        row = rows[metric]
        assert row["n_control"] == len(c) and row["n_treatment"] == len(t)
        assert math.isclose(row["diff"], t.mean() - c.mean(), rel_tol=1e-9, abs_tol=1e-12)
        if se > 0:
            df = (vc + vt) ** 2 / (vc**2 / (len(c) - 1) + vt**2 / (len(t) - 1))
            assert math.isclose(row["se"], se, rel_tol=1e-9)
            assert math.isclose(row["df"], df, rel_tol=1e-9)
            assert math.isclose(row["p"], dist.t_two_sided_p((t.mean() - c.mean()) / se, df), rel_tol=1e-9)


def test_tail_functions_known_values():
    # Published table values of the normal, Student t and chi-square tails.
    assert math.isclose(dist.normal_two_sided_p(1.959963985), 0.05, rel_tol=1e-6)
    assert math.isclose(dist.t_two_sided_p(2.228138852, 10), 0.05, rel_tol=1e-6)
    assert math.isclose(dist.t_quantile(0.975, 10), 2.228138852, rel_tol=1e-6)
    assert math.isclose(dist.chi2_sf_1df(3.841458821), 0.05, rel_tol=1e-6)
    assert np.isfinite(dist.t_two_sided_p(0.0, 3.5))


def _adjusted(spark, rows):
    columns = "treat int, is_chain int, market string, orders_30d long, complete_30d int"
    table = spark.createDataFrame([(*row, 1) for row in rows], columns).withColumn("city_size", F.lit("metro"))
    return statistics.ols_adjusted(table, categorical=("market", "city_size")).first()


def test_adjusted_effect_equals_numpy(spark):
    draw = np.random.default_rng(9)
    rows = [(int(t), int(c), str(m), int(n)) for t, c, m, n in zip(draw.integers(2, size=80), draw.integers(2, size=80), draw.choice(["DK", "SE", "UK"], 80), draw.poisson(20, 80))]
    found = _adjusted(spark, [*rows, (1, 0, "alone", 50)])
    rows.append((1, 0, "alone", 50))
    x = np.array([[1, t, c, m == "SE", m == "UK", m == "alone"] for t, c, m, _ in rows], float)
    y = np.log1p([r[3] for r in rows])
    inverse = np.linalg.inv(x.T @ x)
    residual = y - x @ inverse @ x.T @ y
    room = 1 - np.einsum("ij,jk,ik->i", x, inverse, x)
    z = (x @ inverse)[:-1, 1]  # the last row alone decides its market's coefficient
    assert found.coef == pytest.approx((inverse @ x.T @ y)[1])
    assert found.se == pytest.approx(np.sqrt(((z * residual[:-1] / room[:-1]) ** 2).sum()))
    assert found.r2 == pytest.approx(1 - (residual**2).sum() / ((y - y.mean()) ** 2).sum())


def test_no_interval_without_spare_rows(spark):
    found = _adjusted(spark, [(0, 0, "DK", 3), (1, 0, "DK", 9), (1, 1, "SE", 4)])
    assert found.coef == pytest.approx(np.log(10 / 4))
    assert (found.se, found.ci_low, found.ci_high, found.p) == (None,) * 4
    assert _adjusted(spark, [])[1:] == (None,) * 7
