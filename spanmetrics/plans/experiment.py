"""Randomised experiment datasets: assignment, per-account outcomes, arm summaries, targeting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, Period
from spanmetrics.functions.dates import date_lit
from spanmetrics.operators.ranking import global_positions
from spanmetrics.plans.orders import MONEY, zero_money, pct, ratio

ARMS = ("control", "treatment")


def stratified_assignment(
    accounts: DataFrame,
    salt: str = "spanmetrics",
    signup_from: date = date(2025, 10, 1),
    signup_to: date = date(2026, 6, 30),
    strata=("market", "city_size", "is_chain"),
) -> DataFrame:
    """Alternate control / treatment inside strata, in a salted md5 order.

    Positions within a stratum come from the distributed positions operator,
    so one stratum holding most accounts still spreads over many tasks. The
    hash order is deterministic and engine-portable (md5 of id text + salt).
    """
    eligible = accounts.where(
        (F.col("signup_date") >= date_lit(signup_from)) & (F.col("signup_date") <= date_lit(signup_to))
    ).select("restaurant_id", *strata, F.md5(F.concat(F.col("restaurant_id").cast("string"), F.lit(salt))).alias("hash"))
    ranked = global_positions(
        eligible, [F.col("hash").asc(), F.col("restaurant_id").asc()], group_cols=list(strata),
        position_col="stratum_position", size_col="stratum_size",
    )
    return ranked.select(
        "restaurant_id",
        *strata,
        F.when(F.col("stratum_position") % 2 == 0, F.lit(ARMS[0])).otherwise(F.lit(ARMS[1])).alias("assignment_group"),
    )


def experiment_assignments(assignments: DataFrame, campaigns: DataFrame, campaign_id: str | None = None) -> DataFrame:
    """Assignments of the randomised campaign(s) to the two arms."""
    exp = campaigns.where(F.col("is_experiment") == 1)
    if campaign_id:
        exp = exp.where(F.col("campaign_id") == campaign_id)
    # The campaign list is a fixed table of a few rows.
    return assignments.join(exp.select("campaign_id"), "campaign_id", "left_semi")


def group_balance(assignments: DataFrame, campaigns: DataFrame, accounts: DataFrame) -> DataFrame:
    units = experiment_assignments(assignments, campaigns).join(accounts, "restaurant_id")
    agg = units.groupBy("assignment_group").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("market") == "DK").alias("dk"),
        F.count_if(F.col("city_size") == "metro").alias("metro"),
        F.count_if(F.col("is_chain") == 1).alias("chain"),
        F.count_if(F.col("acquisition_channel") == "Direct sales").alias("direct"),
        F.min("signup_date").alias("earliest_signup"),
        F.max("signup_date").alias("latest_signup"),
    )
    return agg.select(
        "assignment_group",
        "accounts",
        pct("dk", "accounts").alias("pct_dk"),
        pct("metro", "accounts").alias("pct_metro"),
        pct("chain", "accounts").alias("pct_chain"),
        pct("direct", "accounts").alias("pct_direct_sales"),
        "earliest_signup",
        "latest_signup",
    )


EXPERIMENT_COLUMNS = [
    "restaurant_id", "assignment_group", "treat", "market", "city_size", "is_chain", "cuisine_type",
    "acquisition_channel", "signup_cohort", "signup_date", "orders_30d", "gmv_30d", "orders_7d",
    "activated_7d", "tickets_30d", "complete_30d", "eligible_90d", "active_90d",
]


def experiment_dataset(
    assignments: DataFrame, campaigns: DataFrame, accounts: DataFrame, completed: DataFrame,
    tickets: DataFrame, spells: DataFrame, period: Period = DEFAULT_PERIOD,
    window_days: int = 30, activation_days: int = 7, retention_day: int = 90,
) -> DataFrame:
    """One row per experiment account with its early outcomes and covariates.

    Only the experiment's accounts are read on from the orders. Orders and tickets are aggregated
    per (account, day), and each source is joined to the units separately so nothing fans out.
    """
    cutoff = date_lit(period.cutoff)
    units = (
        experiment_assignments(assignments, campaigns)
        .where(F.col("assignment_group").isin(list(ARMS)))
        .select("restaurant_id", "assignment_group")
        .join(accounts, "restaurant_id")
    )
    keys = units.select("restaurant_id", "signup_date")
    own_orders = completed.join(keys, "restaurant_id", "left_semi")
    daily_orders = own_orders.groupBy("restaurant_id", "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_value_eur").alias("v")
    )
    age = F.datediff("order_date", "signup_date")
    order_outcomes = (
        daily_orders.join(keys, "restaurant_id")
        .where((age >= 0) & (age < window_days))
        .groupBy("restaurant_id")
        .agg(
            F.sum("n").alias("orders_30d"),
            F.sum("v").alias("gmv_30d"),
            F.sum(F.when(age < activation_days, F.col("n"))).alias("orders_7d"),
        )
    )
    ticket_age = F.datediff("ticket_date", "signup_date")
    ticket_outcomes = (
        tickets.groupBy("restaurant_id", "ticket_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(keys, "restaurant_id")
        .where((ticket_age >= 0) & (ticket_age < window_days))
        .groupBy("restaurant_id")
        .agg(F.sum("n").alias("tickets_30d"))
    )
    day_90 = F.date_add("signup_date", retention_day)
    covered = (
        spells.select("restaurant_id", "start_date", "end_date")
        .join(keys, "restaurant_id")
        .where((F.col("start_date") <= day_90) & (F.col("end_date").isNull() | (F.col("end_date") >= day_90)))
        .select("restaurant_id")
        .distinct()
        .withColumn("covered_90", F.lit(1))
    )
    joined = (
        units.join(order_outcomes, "restaurant_id", "left")
        .join(ticket_outcomes, "restaurant_id", "left")
        .join(covered, "restaurant_id", "left")
    )
    eligible = (F.date_add("signup_date", retention_day) <= cutoff).cast("int")
    orders_7d = F.coalesce("orders_7d", F.lit(0)).cast("bigint")
    return joined.select(
        "restaurant_id",
        "assignment_group",
        (F.col("assignment_group") == ARMS[1]).cast("int").alias("treat"),
        "market", "city_size", "is_chain", "cuisine_type", "acquisition_channel", "signup_cohort", "signup_date",
        F.coalesce("orders_30d", F.lit(0)).cast("bigint").alias("orders_30d"),
        F.coalesce(F.col("gmv_30d").cast(MONEY), zero_money()).alias("gmv_30d"),
        orders_7d.alias("orders_7d"),
        (orders_7d > 0).cast("int").alias("activated_7d"),
        F.coalesce("tickets_30d", F.lit(0)).cast("bigint").alias("tickets_30d"),
        (F.date_add("signup_date", window_days - 1) <= cutoff).cast("int").alias("complete_30d"),
        eligible.alias("eligible_90d"),
        ((eligible == 1) & F.col("covered_90").isNotNull()).cast("int").alias("active_90d"),
    )


def primary_result(exp: DataFrame) -> DataFrame:
    agg = exp.where(F.col("complete_30d") == 1).groupBy("assignment_group").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg(F.col("orders_30d").cast("double")).alias("average_orders_30d"),
        F.avg(F.col("gmv_30d").cast("double")).alias("average_gmv_30d_eur"),
        (F.lit(100.0) * F.avg(F.col("activated_7d").cast("double"))).alias("activation_7d_pct"),
        F.stddev_samp(F.col("orders_30d").cast("double")).alias("orders_30d_stddev"),
    )
    return agg


def difference_and_uplift(primary: DataFrame) -> DataFrame:
    def arm(col, name):
        return F.max(F.when(F.col("assignment_group") == name, F.col(col)))

    wide = primary.agg(
        arm("average_orders_30d", ARMS[0]).alias("control_orders_30d"),
        arm("average_orders_30d", ARMS[1]).alias("treatment_orders_30d"),
        arm("average_gmv_30d_eur", ARMS[0]).alias("control_gmv_30d"),
        arm("average_gmv_30d_eur", ARMS[1]).alias("treatment_gmv_30d"),
    )
    d_orders = F.col("treatment_orders_30d") - F.col("control_orders_30d")
    d_gmv = F.col("treatment_gmv_30d") - F.col("control_gmv_30d")
    return wide.select(
        "control_orders_30d",
        "treatment_orders_30d",
        d_orders.alias("difference_orders"),
        pct(d_orders, F.col("control_orders_30d")).alias("uplift_orders_pct"),
        "control_gmv_30d",
        "treatment_gmv_30d",
        pct(d_gmv, F.col("control_gmv_30d")).alias("uplift_gmv_pct"),
    )


def day_90_retention(exp: DataFrame) -> DataFrame:
    agg = exp.where(F.col("eligible_90d") == 1).groupBy("assignment_group").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("active_90d").cast("bigint").alias("active_at_90d")
    )
    return agg.select("assignment_group", "accounts", "active_at_90d",
                      pct("active_at_90d", "accounts").alias("retention_90d_pct"))


def targeting_rules(
    accounts: DataFrame, spells: DataFrame, campaigns: DataFrame,
    referral=("CMP-101", date(2025, 7, 1), date(2025, 9, 30)),
    winback=("CMP-102", "DK", date(2025, 10, 1), date(2025, 12, 31)),
) -> DataFrame:
    """Accounts eligible for the targeted campaigns, all of them (no sampling)."""
    ref_id, ref_from, ref_to = referral
    win_id, win_market, win_from, win_to = winback
    latest_spell = spells.groupBy("restaurant_id").agg(
        F.max_by(F.struct("end_type", "end_date"), F.struct("start_date", "subscription_id")).alias("latest")
    )
    signed_up = F.col("signup_date").between(date_lit(ref_from), date_lit(ref_to))
    churned = (F.col("latest.end_type") == "churn") & F.col("latest.end_date").between(date_lit(win_from), date_lit(win_to))
    eligible = F.array(F.when(signed_up, ref_id), F.when((F.col("market") == win_market) & churned, win_id))
    return (
        accounts.join(latest_spell, "restaurant_id", "left")
        .select("restaurant_id", F.explode(F.array_compact(eligible)).alias("campaign_id"))
        .join(campaigns.select("campaign_id", F.col("start_date").alias("eligible_from")), "campaign_id", "left")
        .select("campaign_id", "restaurant_id", F.lit("targeted").alias("assignment_group"), "eligible_from")
    )


def experiment_measures(exp: DataFrame) -> DataFrame:
    sliced = exp.select("assignment_group", F.explode(F.array("market", F.lit("ALL"))).alias("market"), "orders_30d")
    agg = sliced.groupBy("assignment_group", "market").agg(
        F.count(F.lit(1)).alias("assigned_accounts"), F.sum("orders_30d").cast("bigint").alias("orders_30d")
    )
    return agg.select("assignment_group", "market", "assigned_accounts", "orders_30d",
                      ratio("orders_30d", "assigned_accounts").alias("orders_per_account"))
