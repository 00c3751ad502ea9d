"""Recurring revenue: monthly MRR and customers, the MRR bridge, churn and NRR.

Everything starts from the spell expansion (``spell_months``) or the
account-month panel. Panel windows are partitioned by account and hold at
most one row per month of the span, so no window task grows with the data
beyond one account's history; per-month windows run over already
aggregated month rows (bounded by the calendar).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, Period
from spanmetrics.functions.dates import date_lit
from spanmetrics.operators.spells import account_month_spells
from spanmetrics.plans.orders import MONEY, zero_money, monthly_volume, pct, ratio

def _by_month():
    """Month order over a table already reduced to one row per month."""
    return Window.orderBy("month")


def money(col) -> F.Column:
    return (F.col(col) if isinstance(col, str) else col).cast(MONEY)


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row.

    A union followed by a global aggregate: no cross join, and the union
    holds exactly as many rows as there are inputs.
    """
    columns = [c for f in frames for c in f.columns]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return unioned.agg(*[F.max(c).alias(c) for c in columns])


# ------------------------------------------------------------------ monthly MRR


def monthly_mrr_and_customers(active: DataFrame, completed: DataFrame) -> DataFrame:
    per_month = active.groupBy("month").agg(
        F.countDistinct("restaurant_id").alias("active_customers"),
        money(F.sum("mrr_eur")).alias("mrr_eur"),
    )
    volume = monthly_volume(completed).select("month", "orders", "gmv_eur")
    joined = per_month.join(volume, "month", "left")
    prev = F.lag("mrr_eur").over(_by_month())
    return joined.select(
        "month",
        "active_customers",
        "mrr_eur",
        money(F.col("mrr_eur") * 12).alias("arr_eur"),
        ratio("mrr_eur", "active_customers").alias("arpu_eur"),
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("gmv_eur", zero_money()).alias("gmv_eur"),
        ratio(F.coalesce("gmv_eur", zero_money()), F.col("active_customers")).alias("gmv_per_customer_eur"),
        pct(F.col("mrr_eur") - prev, prev).alias("mrr_growth_pct"),
    )


# ------------------------------------------------------------------ bridge (window form)


def _with_history(panel: DataFrame) -> DataFrame:
    """Panel rows with prev (last month's mrr) and prior_max (highest earlier mrr), 0 if none."""
    w = Window.partitionBy("restaurant_id").orderBy("month")
    return panel.select(
        "restaurant_id",
        "month",
        "mrr_eur",
        F.coalesce(F.lag("mrr_eur").over(w), F.lit(0).cast("decimal(18,2)")).alias("prev"),
        F.coalesce(
            F.max("mrr_eur").over(w.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("decimal(18,2)"),
        ).alias("prior_max"),
    )


def _sum_when(cond, value) -> F.Column:
    return money(F.coalesce(F.sum(F.when(cond, value)), F.lit(0)))


def mrr_movement(panel: DataFrame) -> DataFrame:
    h = _with_history(panel)
    mrr, prev, prior = F.col("mrr_eur"), F.col("prev"), F.col("prior_max")
    return (
        h.groupBy("month")
        .agg(
            _sum_when((prev == 0) & (mrr > 0) & (prior == 0), mrr).alias("new_mrr"),
            _sum_when((prev == 0) & (mrr > 0) & (prior > 0), mrr).alias("reactivated_mrr"),
            _sum_when((prev > 0) & (mrr > prev), mrr - prev).alias("expansion_mrr"),
            _sum_when((prev > 0) & (mrr > 0) & (mrr < prev), mrr - prev).alias("contraction_mrr"),
            _sum_when((prev > 0) & (mrr == 0), -prev).alias("churned_mrr"),
            money(F.sum(mrr - prev)).alias("net_mrr_change"),
            money(F.sum(mrr)).alias("closing_mrr"),
        )
        .where(F.col("closing_mrr") > 0)
    )


def churn_and_nrr(panel: DataFrame) -> DataFrame:
    h = _with_history(panel)
    opening = F.col("prev") > 0
    churned = opening & (F.col("mrr_eur") == 0)
    agg = h.groupBy("month").agg(
        F.count_if(opening).alias("opening_customers"),
        F.count_if(churned).alias("churned_customers"),
        F.sum(F.when(churned, F.col("prev"))).alias("churned_prev"),
        F.sum(F.when(opening, F.col("prev"))).alias("opening_prev"),
        F.sum(F.when(opening, F.col("mrr_eur"))).alias("opening_now"),
    )
    return agg.where(F.col("opening_customers") > 0).select(
        "month",
        "opening_customers",
        "churned_customers",
        pct("churned_customers", "opening_customers").alias("customer_churn_pct"),
        pct(F.coalesce("churned_prev", F.lit(0)), "opening_prev").alias("revenue_churn_pct"),
        pct("opening_now", "opening_prev").alias("nrr_pct"),
    )


# ------------------------------------------------------------------ bridge (join form, for reconciliation)


def _paired_months(panel: DataFrame) -> DataFrame:
    """Each panel row with the same account's previous month, by self-join (no window).

    A second, independent route to prev: joining month M to month M-1 on the
    account key rather than taking the lag of an ordered window.
    """
    current = panel.select("restaurant_id", "month", "mrr_eur")
    previous = panel.select(
        "restaurant_id",
        F.add_months("month", 1).alias("month"),
        F.col("mrr_eur").alias("prev_mrr"),
    )
    return current.join(previous, ["restaurant_id", "month"], "left").select(
        "restaurant_id",
        "month",
        "mrr_eur",
        F.coalesce("prev_mrr", F.lit(0).cast("decimal(18,2)")).alias("prev"),
    )


def mrr_movement_4way(panel: DataFrame) -> DataFrame:
    p = _paired_months(panel)
    mrr, prev = F.col("mrr_eur"), F.col("prev")
    agg = p.groupBy("month").agg(
        _sum_when((prev == 0) & (mrr > 0), mrr).alias("new_mrr"),
        _sum_when((prev > 0) & (mrr > prev), mrr - prev).alias("expansion_mrr"),
        _sum_when((prev > 0) & (mrr > 0) & (mrr < prev), mrr - prev).alias("contraction_mrr"),
        _sum_when((prev > 0) & (mrr == 0), -prev).alias("churned_mrr"),
    )
    return agg.withColumn(
        "net_mrr",
        money(F.col("new_mrr") + F.col("expansion_mrr") + F.col("contraction_mrr") + F.col("churned_mrr")),
    )


def churn_by_month_check(panel: DataFrame) -> DataFrame:
    p = _paired_months(panel).where(F.col("prev") > 0)
    agg = p.groupBy("month").agg(
        F.count(F.lit(1)).alias("opening_customers"),
        F.count_if(F.col("mrr_eur") == 0).alias("churned_customers"),
        F.sum("mrr_eur").alias("now"),
        F.sum("prev").alias("before"),
    )
    return agg.select(
        "month",
        "opening_customers",
        "churned_customers",
        pct("churned_customers", "opening_customers").alias("customer_churn_pct"),
        pct("now", "before").alias("nrr_pct"),
    )


# (metric, column in the main computation, column in the check, is a count)
RECONCILED_METRICS = [
    ("new_mrr", "main_new_total", "check_new_mrr", False),
    ("expansion_mrr", "main_expansion_mrr", "check_expansion_mrr", False),
    ("contraction_mrr", "main_contraction_mrr", "check_contraction_mrr", False),
    ("churned_mrr", "main_churned_mrr", "check_churned_mrr", False),
    ("net_mrr_change", "main_net_mrr_change", "check_net_mrr", False),
    ("opening_customers", "main_opening_customers", "check_opening_customers", True),
    ("churned_customers", "main_churned_customers", "check_churned_customers", True),
    ("customer_churn_pct", "main_customer_churn_pct", "check_customer_churn_pct", False),
    ("nrr_pct", "main_nrr_pct", "check_nrr_pct", False),
]


def reconcile_mrr_bridges(
    movement: DataFrame, movement_4way: DataFrame, churn: DataFrame, churn_check: DataFrame,
    tolerance: float = 0.01,
) -> DataFrame:
    """Largest absolute gap per metric between two computations, joined by month."""

    def prefixed(df, prefix):
        return df.select("month", *[F.col(c).alias(f"{prefix}{c}") for c in df.columns if c != "month"])

    main = prefixed(movement.withColumn("new_total", F.col("new_mrr") + F.col("reactivated_mrr")), "main_")
    bridge = main.join(prefixed(movement_4way, "check_"), "month", "full_outer")
    rates = prefixed(churn, "main_").join(prefixed(churn_check, "check_"), "month", "full_outer")
    stacked = []
    for metric, left, right, _ in RECONCILED_METRICS:
        source = bridge if left in bridge.columns else rates
        stacked.append(
            source.select(
                F.lit(metric).alias("metric"),
                F.abs(
                    F.coalesce(F.col(left).cast("double"), F.lit(0.0))
                    - F.coalesce(F.col(right).cast("double"), F.lit(0.0))
                ).alias("diff"),
            )
        )
    diffs = reduce(DataFrame.unionByName, stacked)
    names = diffs.sparkSession.createDataFrame(
        [(m, is_count) for m, _, _, is_count in RECONCILED_METRICS], "metric string, is_count boolean"
    )
    gaps = diffs.groupBy("metric").agg(F.max("diff").alias("max_abs_diff"))
    return (
        F.broadcast(names)
        .join(gaps, "metric", "left")
        .select(
            "metric",
            F.coalesce("max_abs_diff", F.lit(0.0)).alias("max_abs_diff"),
            F.when(F.col("is_count"), F.coalesce("max_abs_diff", F.lit(0.0)) == 0)
            .otherwise(F.coalesce("max_abs_diff", F.lit(0.0)) <= tolerance)
            .alias("ok"),
        )
    )


# ------------------------------------------------------------------ revenue and plans


def total_revenue(active: DataFrame, plans: DataFrame, completed: DataFrame) -> DataFrame:
    """MRR plus commission on completed GMV at each active account's plan rate."""
    from spanmetrics.plans.orders import completed_by_account_month

    per_account = account_month_spells(active).join(
        plans.select("plan_id", "commission_rate"), "plan_id", "left"
    )
    gmv = completed_by_account_month(completed).select("restaurant_id", "month", F.col("gmv_eur").alias("gmv"))
    joined = per_account.join(gmv, ["restaurant_id", "month"], "left")
    rate = F.coalesce("commission_rate", F.lit(0.0))
    agg = joined.groupBy("month").agg(
        money(F.sum("mrr_eur")).alias("mrr_eur"),
        money(F.coalesce(F.sum("gmv"), F.lit(0))).alias("gmv_eur"),
        F.coalesce(F.sum(F.col("gmv").cast("double") * rate), F.lit(0.0)).alias("commission_revenue_eur"),
    )
    total = F.col("mrr_eur").cast("double") + F.col("commission_revenue_eur")
    return agg.select(
        "month",
        "mrr_eur",
        "gmv_eur",
        "commission_revenue_eur",
        total.alias("total_revenue_eur"),
        pct("commission_revenue_eur", total).alias("commission_revenue_pct"),
    )


def metrics_by_plan(
    active: DataFrame, plans: DataFrame, completed: DataFrame, spells: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    month = date_lit(period.last_month)
    on_plan = (
        active.where(F.col("month") == month)
        .groupBy("plan_id", "restaurant_id")
        .agg(
            F.sum("mrr_eur").alias("mrr"),
            F.sum("discount_pct").alias("discount_sum"),
            F.count(F.lit(1)).alias("spells"),
        )
    )
    month_orders = (
        completed.where(F.col("order_month") == month)
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value_eur").alias("gmv"))
    )
    per_plan = (
        on_plan.join(month_orders, "restaurant_id", "left")
        .groupBy("plan_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            money(F.sum("mrr")).alias("mrr_eur"),
            (F.sum("discount_sum") / F.sum("spells")).alias("average_discount_pct"),
            money(F.coalesce(F.sum("gmv"), F.lit(0))).alias("monthly_gmv_eur"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        )
    )
    churns = spells.where(F.col("is_churn") == 1).groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("historical_churns")
    )
    return (
        plans.join(per_plan, "plan_id", "left")
        .join(churns, "plan_id", "left")
        .select(
            "plan_name",
            F.col("monthly_price_eur").alias("list_price_eur"),
            F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
            F.coalesce("mrr_eur", zero_money()).alias("mrr_eur"),
            ratio("mrr_eur", "customers").alias("arpu_eur"),
            "average_discount_pct",
            F.coalesce("monthly_gmv_eur", zero_money()).alias("monthly_gmv_eur"),
            ratio("orders", "customers").alias("average_orders"),
            F.coalesce("historical_churns", F.lit(0).cast("bigint")).alias("historical_churns"),
        )
    )


def executive_summary(
    spells: DataFrame, active: DataFrame, completed: DataFrame,
    period: Period = DEFAULT_PERIOD, churn_months: int = 12,
) -> DataFrame:
    cutoff = date_lit(period.cutoff)
    window_start = F.add_months(date_lit(period.last_month), -(churn_months - 1))
    is_active = (F.col("start_date") <= cutoff) & (F.col("end_date").isNull() | (F.col("end_date") >= cutoff))
    is_recent_churn = (F.col("end_type") == "churn") & (F.col("end_date") >= window_start)
    spell_stats = spells.agg(
        F.count_if(is_active).alias("active_customers"),
        money(F.coalesce(F.sum(F.when(is_active, F.col("mrr_eur"))), F.lit(0))).alias("mrr_eur"),
        F.count_if(is_recent_churn).alias("recent_churns"),
    )
    base = active.where(
        (F.col("month") >= window_start) & (F.col("month") <= date_lit(period.last_month))
    ).agg((F.count(F.lit(1)) / F.lit(float(churn_months))).alias("average_base"))
    latest = completed.where(F.col("order_date") >= date_lit(period.last_month)).agg(
        F.count(F.lit(1)).alias("orders_latest_month"),
        money(F.coalesce(F.sum("order_value_eur"), F.lit(0))).alias("gmv_latest_month_eur"),
    )
    row = one_row(spell_stats, base, latest)
    return row.select(
        "active_customers",
        "mrr_eur",
        money(F.col("mrr_eur") * 12).alias("arr_eur"),
        ratio("mrr_eur", "active_customers").alias("arpu_eur"),
        "orders_latest_month",
        "gmv_latest_month_eur",
        pct("recent_churns", "average_base").alias("annual_churn_pct"),
    )


def key_metrics(
    accounts: DataFrame,
    orders: DataFrame,
    monthly: DataFrame,
    churn: DataFrame,
    retention_by_age: DataFrame,
    period: Period = DEFAULT_PERIOD,
    rate_months: int = 12,
    growth_months: int = 6,
) -> DataFrame:
    """Fourteen headline figures in one row, each from its own small aggregate."""
    completed = F.col("is_completed") == 1
    totals = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money(F.coalesce(F.sum(F.when(completed, F.col("order_value_eur"))), F.lit(0))).alias("total_gmv_eur"),
        F.avg(F.when(completed, F.col("order_value_eur").cast("double"))).alias("average_order_value_eur"),
    )
    n_accounts = accounts.agg(F.count(F.lit(1)).alias("restaurants"))
    recency = Window.orderBy(F.col("month").desc())
    ranked = monthly.select("*", F.row_number().over(recency).alias("recency"))
    latest = ranked.where(F.col("recency") == 1).select(
        F.col("active_customers").alias("latest_month_active_customers"),
        F.col("mrr_eur").alias("latest_month_mrr_eur"),
        money(F.col("mrr_eur") * 12).alias("latest_month_arr_eur"),
        F.col("arpu_eur").alias("latest_month_arpu_eur"),
    )
    growth = ranked.where(F.col("recency") <= growth_months).agg(
        F.avg("mrr_growth_pct").alias("average_mrr_growth_6m_pct")
    )
    rate_start = F.add_months(date_lit(period.last_month), -(rate_months - 1))
    rates = churn.where(F.col("month") >= rate_start).agg(
        F.avg("customer_churn_pct").alias("average_monthly_churn_12m_pct"),
        F.avg("nrr_pct").alias("average_nrr_12m_pct"),
    )
    retention = retention_by_age.agg(
        F.max(F.when(F.col("lifecycle_month") == 3, F.col("mean_retention_pct"))).alias("average_month_3_retention_pct"),
        F.max(F.when(F.col("lifecycle_month") == 6, F.col("mean_retention_pct"))).alias("average_month_6_retention_pct"),
    )
    row = one_row(n_accounts, totals, latest, growth, rates, retention)
    return row.select(
        F.lit(period.label).alias("period"),
        "restaurants",
        "total_orders",
        "total_gmv_eur",
        "latest_month_active_customers",
        "latest_month_mrr_eur",
        "latest_month_arr_eur",
        "latest_month_arpu_eur",
        "average_order_value_eur",
        "average_monthly_churn_12m_pct",
        "average_nrr_12m_pct",
        "average_month_3_retention_pct",
        "average_month_6_retention_pct",
        "average_mrr_growth_6m_pct",
    )
