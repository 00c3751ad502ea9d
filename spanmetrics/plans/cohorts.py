"""Signup cohorts: retention by lifecycle month, wide matrices and survival by market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, Period
from spanmetrics.functions.dates import date_lit, month_index
from spanmetrics.operators.spells import account_month_spells
from spanmetrics.plans.orders import MONEY, zero_money, pct, ratio

ALL = "ALL"


def _cohort_accounts(accounts: DataFrame, period: Period) -> DataFrame:
    in_span = (F.col("signup_month") >= date_lit(period.start)) & (
        F.col("signup_month") <= date_lit(period.last_month)
    )
    return accounts.where(in_span).select("restaurant_id", "market", "signup_month", "signup_cohort")


def _cohort_activity(active: DataFrame, cohort_accounts: DataFrame) -> DataFrame:
    """(restaurant_id, market, cohort, lifecycle_month, mrr) for active account-months at age >= 0."""
    per_account = account_month_spells(active).select("restaurant_id", "month", "mrr_eur")
    return (
        per_account.join(cohort_accounts, "restaurant_id")
        .select(
            "restaurant_id",
            "market",
            F.col("signup_cohort").alias("cohort"),
            (month_index("month") - month_index("signup_month")).alias("lifecycle_month"),
            "mrr_eur",
        )
        .where(F.col("lifecycle_month") >= 0)
    )


def _cohort_grid(cohort_sizes: DataFrame, period: Period) -> DataFrame:
    """Every (slice, cohort, age) from 0 to the age reached at the last month."""
    last = month_index(date_lit(period.last_month))
    return cohort_sizes.select(
        "*",
        F.explode(
            F.sequence(F.lit(0), (last - month_index(F.to_date(F.concat("cohort", F.lit("-01"))))).cast("int"))
        ).alias("lifecycle_month"),
    )


def long_term_retention(accounts: DataFrame, active: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    cohort_accounts = _cohort_accounts(accounts, period)
    sizes = cohort_accounts.groupBy(F.col("signup_cohort").alias("cohort")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    activity = (
        _cohort_activity(active, cohort_accounts)
        .groupBy("cohort", "lifecycle_month")
        .agg(F.count(F.lit(1)).alias("active_subscriptions"), F.sum("mrr_eur").cast(MONEY).alias("mrr_eur"))
    )
    return (
        _cohort_grid(sizes, period)
        .join(activity, ["cohort", "lifecycle_month"], "left")
        .select(
            "cohort",
            "cohort_size",
            F.col("lifecycle_month").cast("int").alias("lifecycle_month"),
            F.coalesce("active_subscriptions", F.lit(0).cast("bigint")).alias("active_subscriptions"),
            pct(F.coalesce("active_subscriptions", F.lit(0)), F.col("cohort_size")).alias("retention_pct"),
            F.coalesce("mrr_eur", zero_money()).alias("mrr_eur"),
            ratio("mrr_eur", "active_subscriptions").alias("arpu_eur"),
        )
    )


def retention_pivot(retention: DataFrame, ages, size_name: str) -> DataFrame:
    """Wide view: one column M<age> per requested age (explicit pivot values)."""
    wide = (
        retention.groupBy("cohort", "cohort_size")
        .pivot("lifecycle_month", list(ages))
        .agg(F.first("retention_pct"))
    )
    return wide.select(
        "cohort",
        F.col("cohort_size").alias(size_name),
        *[F.col(str(a)).cast("double").alias(f"M{a}") for a in ages],
    )


def retention_matrix(retention: DataFrame) -> DataFrame:
    return retention_pivot(retention, [1, 2, 3, 4, 5, 6, 9, 12], "signups")


def retention_full_matrix(retention: DataFrame, max_age: int = 12) -> DataFrame:
    return retention_pivot(retention, list(range(0, max_age + 1)), "cohort_size")


def mean_retention_by_age(retention: DataFrame) -> DataFrame:
    return retention.groupBy("lifecycle_month").agg(
        F.count(F.lit(1)).alias("cohorts"), F.avg("retention_pct").alias("mean_retention_pct")
    )


def survival_by_market(
    accounts: DataFrame, spells: DataFrame, period: Period = DEFAULT_PERIOD,
    horizons=(3, 6, 12), days_per_month: float = 30.44,
) -> DataFrame:
    cutoff = date_lit(period.cutoff)
    last_churn = spells.where(F.col("is_churn") == 1).groupBy("restaurant_id").agg(
        F.max("end_date").alias("last_churn_end")
    )
    per_account = accounts.join(last_churn, "restaurant_id", "left").select(
        "market",
        (F.datediff(cutoff, "signup_date") / days_per_month).cast("int").alias("observable"),
        (F.datediff(F.coalesce("last_churn_end", cutoff), "signup_date") / days_per_month)
        .cast("int")
        .alias("survived"),
    )
    aggs = [F.count(F.lit(1)).alias("accounts")]
    for h in horizons:
        aggs.append(F.count_if(F.col("observable") >= h).alias(f"observable_{h}"))
        aggs.append(F.count_if((F.col("observable") >= h) & (F.col("survived") >= h)).alias(f"survived_{h}"))
    agg = per_account.groupBy("market").agg(*aggs)
    return agg.select(
        "market",
        "accounts",
        *[pct(f"survived_{h}", f"observable_{h}").alias(f"retention_{h}m_pct") for h in horizons],
    )


def retention_measure(accounts: DataFrame, active: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Cohort retention per market slice and for all markets ('ALL').

    Distinct active accounts are counted per slice, never summed across
    slices, so the 'ALL' rows equal the unsliced retention.
    """
    cohort_accounts = _cohort_accounts(accounts, period)
    slices = F.explode(F.array(F.col("market"), F.lit(ALL))).alias("slice")
    sizes = (
        cohort_accounts.select(slices, F.col("signup_cohort").alias("cohort"))
        .groupBy(F.col("slice").alias("market"), "cohort")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    activity = (
        _cohort_activity(active, cohort_accounts)
        .select(slices, "cohort", "lifecycle_month")
        .groupBy(F.col("slice").alias("market"), "cohort", "lifecycle_month")
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    return (
        _cohort_grid(sizes, period)
        .join(activity, ["market", "cohort", "lifecycle_month"], "left")
        .select(
            "market",
            "cohort",
            F.col("lifecycle_month").cast("int").alias("lifecycle_month"),
            "cohort_size",
            F.coalesce("active_accounts", F.lit(0).cast("bigint")).alias("active_accounts"),
            pct(F.coalesce("active_accounts", F.lit(0)), F.col("cohort_size")).alias("retention_pct"),
        )
    )
