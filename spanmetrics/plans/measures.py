"""Sliceable BI measures: cubes over month, market and plan, time intelligence, sketches.

Measures that a dashboard filters by market or plan are computed for every
slice at once with grouping sets; distinct counts are counted per slice,
never summed across slices. Approximate measures use mergeable sketches
(HLL for distinct accounts, KLL for quantiles), built per account-month
first so the hot account is collapsed before any join, then merged per
slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, Period
from spanmetrics.functions.dates import date_lit, month_sequence
from spanmetrics.plans.orders import MONEY, zero_money, pct, ratio
from spanmetrics.plans.recurring import _with_history

UNKNOWN = "UNKNOWN"
ALL = "ALL"


def _market_of(accounts: DataFrame) -> DataFrame:
    return accounts.select("restaurant_id", "market")


def _with_market(df: DataFrame, accounts: DataFrame) -> DataFrame:
    return df.join(_market_of(accounts), "restaurant_id", "left").withColumn(
        "market", F.coalesce("market", F.lit(UNKNOWN))
    )


def _sliced(col: str = "market") -> F.Column:
    return F.explode(F.array(F.col(col), F.lit(ALL)))


def order_measures_cube(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    per_account = orders.groupBy("restaurant_id", F.col("order_month").alias("month")).agg(
        F.count_if(F.col("is_completed") == 1).alias("completed"),
        F.sum(F.when(F.col("is_completed") == 1, F.col("order_value_eur"))).alias("gmv"),
        F.count_if(F.col("is_completed") == 0).alias("non_completed"),
        F.count(F.lit(1)).alias("all_orders"),
    )
    cube = (
        _with_market(per_account, accounts)
        .cube("month", "market")
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.sum("completed").cast("bigint").alias("completed_orders"),
            F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("gmv_eur"),
            F.sum("non_completed").cast("bigint").alias("non_completed_orders"),
            F.sum("all_orders").alias("all_orders"),
        )
    )
    return cube.select(
        "month", "market", "grouping_id", "completed_orders", "gmv_eur",
        ratio("gmv_eur", "completed_orders").alias("aov"),
        "non_completed_orders",
        pct("non_completed_orders", "all_orders").alias("cancellation_rate_pct"),
    )


def subscription_measures_cube(active: DataFrame, accounts: DataFrame, plans: DataFrame) -> DataFrame:
    rows = _with_market(active, accounts).join(
        plans.select("plan_id", "plan_name"), "plan_id", "left"
    ).withColumn("plan_name", F.coalesce("plan_name", "plan_id"))
    sets = [["month", "market", "plan_name"], ["month", "market"], ["month", "plan_name"], ["month"]]
    agg = rows.groupingSets(sets, "month", "market", "plan_name").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.countDistinct("restaurant_id").alias("active_customers"),
        F.sum("mrr_eur").cast(MONEY).alias("mrr_eur"),
    )
    return agg.select(
        "month", "market", "plan_name", "grouping_id", "active_customers", "mrr_eur",
        (F.col("mrr_eur") * 12).cast(MONEY).alias("arr_eur"),
        ratio("mrr_eur", "active_customers").alias("arpu_eur"),
    )


def _slice_months(slices: DataFrame, period: Period, skip_months: int = 0) -> DataFrame:
    """Every month of the span for each slice, generated per slice (no join)."""
    start = F.add_months(date_lit(period.start), skip_months)
    return slices.select("market", F.explode(month_sequence(start, date_lit(period.last_month))).alias("month"))


def mrr_time_intelligence(active: DataFrame, accounts: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    mrr = (
        _with_market(active, accounts)
        .select(_sliced().alias("market"), "month", "mrr_eur")
        .groupBy("market", "month")
        .agg(F.sum("mrr_eur").cast(MONEY).alias("mrr_eur"))
    )
    grid = _slice_months(mrr.select("market").distinct(), period)
    filled = grid.join(mrr, ["market", "month"], "left").withColumn(
        "mrr_eur", F.coalesce("mrr_eur", zero_money())
    )
    # One row per slice and month: a gap-free calendar, so lag is the previous month.
    prev = F.lag("mrr_eur").over(Window.partitionBy("market").orderBy("month"))
    return filled.select(
        "market", "month", "mrr_eur", prev.alias("previous_month_mrr"),
        pct(F.col("mrr_eur") - prev, prev).alias("mrr_growth_pct"),
    )


def churn_measures(
    spells: DataFrame, active: DataFrame, accounts: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Churn dated by the spell's end month against the previous month-end base."""
    churned = (
        _with_market(spells.where(F.col("is_churn") == 1), accounts)
        .select(_sliced().alias("market"), F.col("end_month").alias("month"), "restaurant_id", "mrr_eur")
        .groupBy("market", "month")
        .agg(
            F.countDistinct("restaurant_id").alias("churned_customers"),
            F.sum("mrr_eur").cast(MONEY).alias("churned_mrr_eur"),
        )
    )
    base = (
        _with_market(active, accounts)
        .select(_sliced().alias("market"), F.add_months("month", 1).alias("month"), "restaurant_id", "mrr_eur")
        .groupBy("market", "month")
        .agg(
            F.countDistinct("restaurant_id").alias("previous_base"),
            F.sum("mrr_eur").cast(MONEY).alias("previous_mrr"),
        )
    )
    slices = churned.select("market").union(base.select("market")).distinct()
    grid = _slice_months(slices, period, skip_months=1)
    joined = grid.join(churned, ["market", "month"], "left").join(base, ["market", "month"], "left")
    churn_pct = pct(F.coalesce("churned_customers", F.lit(0)), F.col("previous_base"))
    return joined.select(
        "market", "month",
        F.coalesce("churned_customers", F.lit(0).cast("bigint")).alias("churned_customers"),
        F.coalesce("churned_mrr_eur", zero_money()).alias("churned_mrr_eur"),
        F.coalesce("previous_base", F.lit(0).cast("bigint")).alias("previous_base"),
        F.coalesce("previous_mrr", zero_money()).alias("previous_mrr"),
        churn_pct.alias("churn_pct"),
        pct(F.coalesce("churned_mrr_eur", zero_money()), F.col("previous_mrr")).alias("revenue_churn_pct"),
        (F.lit(100.0) * (1 - F.pow(1 - churn_pct / 100.0, 12))).alias("annualised_churn_pct"),
    )


def nrr_sliced(panel: DataFrame, accounts: DataFrame) -> DataFrame:
    h = _with_market(_with_history(panel), accounts).where(F.col("prev") > 0)
    agg = h.select(_sliced().alias("market"), "month", "prev", "mrr_eur").groupBy("market", "month").agg(
        F.count(F.lit(1)).alias("opening_accounts"),
        F.sum("prev").cast(MONEY).alias("opening_mrr"),
        F.sum("mrr_eur").cast(MONEY).alias("retained_mrr"),
    )
    return agg.withColumn("nrr_pct", pct("retained_mrr", "opening_mrr"))


BRIDGE_PARTS = ("new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "net_mrr_change")


def mrr_bridge_sums(movement: DataFrame) -> DataFrame:
    rows = movement.select(
        F.year("month").alias("year"), F.concat(F.lit("Q"), F.quarter("month")).alias("quarter"), *BRIDGE_PARTS
    )
    return rows.rollup("year", "quarter").agg(*[F.sum(c).cast(MONEY).alias(c) for c in BRIDGE_PARTS])


# ------------------------------------------------------------------ approximate measures


def active_accounts_approx(completed: DataFrame, accounts: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct ordering accounts per market and month from HLL sketches; 'ALL' merges them."""
    per_account = completed.groupBy("restaurant_id", F.col("order_month").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_market = _with_market(per_account, accounts).groupBy("market", "month").agg(
        F.sum("n").alias("orders"), F.hll_sketch_agg("restaurant_id", lg_k).alias("sketch")
    )
    all_markets = per_market.groupBy("month").agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("sketch").alias("sketch")
    ).select(F.lit(ALL).alias("market"), "month", "orders", "sketch")
    return per_market.unionByName(all_markets).select(
        "market", "month", F.col("orders").cast("bigint").alias("orders"),
        F.hll_sketch_estimate("sketch").alias("accounts_estimate"),
    )


QUANTILES = (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9), ("p99", 0.99))


def order_value_quantiles_approx(completed: DataFrame, accounts: DataFrame, k: int = 2000) -> DataFrame:
    """Order-value quantiles per market and month from KLL sketches.

    A sketch per (account, month) is built map-side, so the hot account
    becomes one small binary value before the join to accounts; sketches are
    then merged per market and month. With k = 2000 the rank error stays
    well under 1 % of n.
    """
    per_account = completed.groupBy("restaurant_id", F.col("order_month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_double(F.col("order_value_eur").cast("double"), k).alias("sketch"),
    )
    merged = per_account.join(_market_of(accounts), "restaurant_id").groupBy("market", "month").agg(
        F.sum("n").cast("bigint").alias("orders"), F.kll_merge_agg_double("sketch", k).alias("sketch")
    )
    return merged.select(
        "market", "month", "orders",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES],
    )
