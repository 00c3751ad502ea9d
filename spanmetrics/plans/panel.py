"""Account-month feature panel for modelling, and reports built on it.

One hash exchange on restaurant_id carries the panel; every feature window
below is partitioned by restaurant_id and ordered by month, so all of them
(including the second layer on derived columns) run in that same
partitioning without another shuffle. Each window holds one account's
months, at most the length of the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanmetrics.functions.dates import month_index
from spanmetrics.plans.orders import MONEY, zero_money, ratio

def _by_account():
    return Window.partitionBy("restaurant_id").orderBy("month")

FEATURE_PANEL_COLUMNS = [
    "restaurant_id", "month", "market", "city_size", "cuisine_type", "is_chain", "signup_cohort",
    "plan_id", "mrr_eur", "is_active", "orders", "gmv_eur", "aov", "cancellation_rate", "tickets",
    "csat", "tenure_months", "previous_month_orders", "rolling_3m_orders", "activity_ratio",
    "cumulative_tickets", "peak_orders", "orders_vs_peak", "trend_3m", "months_below",
    "next_month_mrr", "next_month_active", "next_month_gmv", "next_month_churn",
]


def order_activity(orders: DataFrame) -> DataFrame:
    """Counts and value of the orders of every account and month, with channel and fulfilment of the completed ones."""
    completed = F.col("is_completed") == 1
    return orders.groupBy("restaurant_id", F.col("order_month").alias("month")).agg(
        F.count_if(F.col("is_completed") == 1).alias("orders"),
        F.sum(F.when(F.col("is_completed") == 1, F.col("order_value_eur"))).alias("gmv"),
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if(F.col("is_completed") == 0).alias("non_completed"),
        F.count_if(completed & (F.col("order_channel") == "app")).alias("by_app"),
        F.count_if(completed & F.col("order_channel").isNotNull()).alias("with_channel"),
        F.count_if(completed & (F.col("fulfilment_type") == "delivery")).alias("delivered"),
        F.count_if(completed & F.col("fulfilment_type").isNotNull()).alias("with_fulfilment"),
    )


def _support(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy("restaurant_id", F.col("ticket_month").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("satisfaction_score").alias("csat")
    )


def feature_panel(
    panel: DataFrame, accounts: DataFrame, activity: DataFrame, tickets: DataFrame, ratio_floor: float = 0.85
) -> DataFrame:
    """The features, with ``activity`` from ``order_activity``."""
    base = (
        panel.join(
            accounts.select("restaurant_id", "market", "city_size", "cuisine_type", "is_chain", "signup_cohort", "signup_month"),
            "restaurant_id",
        )
        .join(activity.select("restaurant_id", "month", "orders", "gmv", "all_orders", "non_completed"), ["restaurant_id", "month"], "left")
        .join(_support(tickets), ["restaurant_id", "month"], "left")
    )
    orders_ = F.coalesce("orders", F.lit(0).cast("bigint"))
    gmv = F.coalesce(F.col("gmv").cast(MONEY), zero_money())
    tickets_ = F.coalesce("tickets", F.lit(0).cast("bigint"))
    first = base.select(
        "restaurant_id", "month", "market", "city_size", "cuisine_type", "is_chain", "signup_cohort",
        "plan_id", "mrr_eur", "is_active",
        orders_.alias("orders"),
        gmv.alias("gmv_eur"),
        F.coalesce(ratio(gmv, orders_), F.lit(0.0)).alias("aov"),
        F.coalesce(ratio("non_completed", "all_orders"), F.lit(0.0)).alias("cancellation_rate"),
        tickets_.alias("tickets"),
        "csat",
        (month_index("month") - month_index("signup_month")).cast("int").alias("tenure_months"),
    )
    rolling = F.avg(F.col("orders").cast("double")).over(_by_account().rowsBetween(-3, -1))
    peak = F.max("orders").over(_by_account().rowsBetween(Window.unboundedPreceding, 0))
    next_active = F.lead("is_active").over(_by_account())
    second = first.select(
        "*",
        F.lag("orders").over(_by_account()).alias("previous_month_orders"),
        rolling.alias("rolling_3m_orders"),
        ratio("orders", rolling).alias("activity_ratio"),
        F.sum("tickets").over(_by_account().rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_tickets"),
        peak.alias("peak_orders"),
        ratio("orders", peak).alias("orders_vs_peak"),
        F.lead("mrr_eur").over(_by_account()).alias("next_month_mrr"),
        next_active.alias("next_month_active"),
        F.lead("gmv_eur").over(_by_account()).alias("next_month_gmv"),
        F.when(next_active.isNull(), F.lit(None))
        .when((F.col("is_active") == 1) & (next_active == 0), 1)
        .otherwise(0)
        .alias("next_month_churn"),
    )
    trend = ratio("rolling_3m_orders", F.lag("rolling_3m_orders", 3).over(_by_account()))
    below = F.sum(F.when(F.col("activity_ratio") < ratio_floor, 1).otherwise(0)).over(_by_account().rowsBetween(-3, 0))
    third = second.select("*", trend.alias("trend_3m"), below.cast("int").alias("months_below"))
    return third.select(
        *[
            F.col(c).cast("int").alias(c) if c in ("next_month_active", "next_month_churn") else F.col(c)
            for c in FEATURE_PANEL_COLUMNS
        ]
    )


def days_since_last_order(features: DataFrame, completed: DataFrame) -> DataFrame:
    """Days from the latest completed order up to each panel month's last day.

    Order months outside the panel (before an account's first panel month)
    still feed the running maximum, so earlier orders are not lost.
    """
    latest = completed.groupBy("restaurant_id", F.col("order_month").alias("month")).agg(
        F.max("order_date").alias("month_last_order")
    )
    rows = features.select("restaurant_id", "month", F.lit(True).alias("in_panel")).join(
        latest, ["restaurant_id", "month"], "full_outer"
    )
    running = F.max("month_last_order").over(_by_account().rowsBetween(Window.unboundedPreceding, 0))
    with_last = rows.select("restaurant_id", "month", "in_panel", running.alias("last_order_date"))
    return with_last.where(F.col("in_panel")).select(
        "restaurant_id",
        "month",
        "last_order_date",
        F.datediff(F.last_day("month"), "last_order_date").cast("int").alias("days_since_last_order"),
    )


def monthly_metrics_active(features: DataFrame) -> DataFrame:
    agg = features.where(F.col("is_active") == 1).groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("mrr_eur").cast(MONEY).alias("mrr_eur"),
        F.sum("orders").alias("orders"),
        F.sum("gmv_eur").cast(MONEY).alias("gmv_eur"),
    )
    # One row per month: the window spans the calendar only.
    prev = F.lag("mrr_eur").over(Window.orderBy("month"))
    return agg.select(
        "month",
        "active_customers",
        "mrr_eur",
        "orders",
        "gmv_eur",
        ratio("mrr_eur", "active_customers").alias("arpu_eur"),
        (F.lit(100.0) * ratio(F.col("mrr_eur") - prev, prev)).alias("mrr_growth_pct"),
    )
