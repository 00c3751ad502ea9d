"""Order reports against their DuckDB statements over the raw extract."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from spanmetrics import jobs
from spanmetrics.plans import cleaning, orders
from spanmetrics.sources.raw import RAW_SCHEMAS

CASES = {
    "clean_orders": (jobs.clean_orders, cleaning.CLEAN_ORDERS_SQL),
    "monthly_volume": (jobs.monthly_volume, orders.MONTHLY_VOLUME_SQL),
    "order_quality": (jobs.order_quality, orders.ORDER_QUALITY_SQL),
    "weekday_effect": (jobs.weekday_effect, orders.WEEKDAY_EFFECT_SQL),
}


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalise(row) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(round(v, 6))
        elif hasattr(v, "as_tuple"):
            out.append(float(v))
        else:
            out.append(v)
    return tuple(out)


def assert_same(spark_rows, sql_rows):
    left = sorted((normalise(r) for r in spark_rows), key=repr)
    right = sorted((normalise(r) for r in sql_rows), key=repr)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    job, sql = CASES[name]
    result = job(spark, data_dir)
    assert_same([tuple(r) for r in result.collect()], duckdb_rows(data_dir, sql))


def test_monthly_volume_counts_each_order_once(spark, odd_dir):
    volume = jobs.monthly_volume(spark, odd_dir)
    clean = jobs.clean_orders(spark, odd_dir)
    assert volume.groupBy().sum("orders").first()[0] == clean.where("is_completed = 1").count()
    assert clean.groupBy("order_id").count().where("count > 1").count() == 0

