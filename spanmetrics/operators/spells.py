"""Interval ("spell") expansion: plan periods to the month-ends they cover.

A spell counts as active in month M when it covers M's last day. Instead of
joining spells to a calendar with a range predicate (a nested-loop join),
each spell generates its own months with ``sequence``: the work is
proportional to the output and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, Period
from spanmetrics.functions.dates import date_lit, month_sequence, month_start


def spell_months(
    spells: DataFrame,
    period: Period = DEFAULT_PERIOD,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """One row per (subscription_id, month) in which the spell is active at month-end.

    Months run from the period start to the cutoff month, and a month-end must
    not pass the cutoff. A spell ending mid-month is not active that month; a
    spell that starts and ends inside one month yields nothing.
    Output: subscription_id, restaurant_id, month, plan_id, mrr_eur (+ extra_columns).
    """
    cutoff = date_lit(period.cutoff)
    effective_end = F.least(F.coalesce(F.col("end_date"), cutoff), cutoff)
    last_covered = F.when(
        effective_end == F.last_day(effective_end), month_start(effective_end)
    ).otherwise(F.add_months(month_start(effective_end), -1))
    first = F.greatest(month_start("start_date"), date_lit(period.start))
    return spells.select(
        "subscription_id",
        "restaurant_id",
        F.explode(month_sequence(first, last_covered)).alias("month"),
        "plan_id",
        "mrr_eur",
        *extra_columns,
    )


def account_month_spells(active: DataFrame) -> DataFrame:
    """Collapse spell-months to one row per (restaurant_id, month).

    mrr_eur is the sum over active spells, active_spells their number and
    plan_id the plan of the spell with the latest start (ties: larger id).
    ``active`` must carry start_date (use ``extra_columns=("start_date",)``).
    """
    return active.groupBy("restaurant_id", "month").agg(
        F.sum("mrr_eur").cast("decimal(18,2)").alias("mrr_eur"),
        F.count(F.lit(1)).cast("int").alias("active_spells"),
        F.max_by("plan_id", F.struct("start_date", "subscription_id")).alias("plan_id"),
    )


def account_month_panel(
    spells: DataFrame, accounts: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Account x month grid from each account's first month to the cutoff month.

    Accounts are the clean accounts plus any account with an active spell.
    The first month is the earlier of the signup month and the first active
    month, never before the period start. Months without an active spell
    carry mrr 0 and is_active 0.

    Both sides of the join are hash-partitioned on restaurant_id only, which
    also satisfies the per-account windows that panel features use, so
    downstream windows add no shuffle.
    """
    per_month = account_month_spells(spell_months(spells, period, extra_columns=("start_date",)))
    first_active = per_month.groupBy("restaurant_id").agg(F.min("month").alias("first_active"))
    starts = (
        accounts.select("restaurant_id", "signup_month")
        .join(first_active, "restaurant_id", "full_outer")
        .select(
            "restaurant_id",
            F.greatest(
                F.least("signup_month", "first_active"), date_lit(period.start)
            ).alias("first_month"),
        )
        .where(F.col("first_month").isNotNull())
    )
    grid = starts.select(
        "restaurant_id",
        F.explode(month_sequence(F.col("first_month"), date_lit(period.last_month))).alias("month"),
    )
    return (
        grid.repartition("restaurant_id")
        .join(per_month.repartition("restaurant_id"), ["restaurant_id", "month"], "left")
        .select(
            "restaurant_id",
            "month",
            F.coalesce("mrr_eur", F.lit(0).cast("decimal(18,2)")).alias("mrr_eur"),
            F.when(F.col("active_spells") > 0, 1).otherwise(0).alias("is_active"),
            F.coalesce("active_spells", F.lit(0)).alias("active_spells"),
            "plan_id",
        )
    )
