"""Data-quality reports: cleaning counts, rule violations, orphans, spell checks, feed health."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, MARKETS, ORDER_STATUSES, Period
from spanmetrics.functions import text as tx
from spanmetrics.functions.dates import date_lit, month_start
from spanmetrics.plans.recurring import one_row


# ------------------------------------------------------------------ rule violations


def quality_rule_violations(restaurant_raw: DataFrame, subscription_raw: DataFrame, order_raw: DataFrame) -> DataFrame:
    """Raw rows (copies included) breaking each cleaning rule; all eight rules always listed."""
    r = restaurant_raw.agg(
        F.count_if(tx.market_code("market") == "UNMAPPED").alias("market_unmapped"),
        F.count_if(tx.parse_mixed_date("signup_date").isNull()).alias("signup_date_unparsed"),
    )
    start = tx.parse_iso_date("start_date")
    end_text = F.trim("end_date")
    is_open = end_text.isNull() | F.lower(end_text).isin("", "null")
    end = tx.parse_iso_date("end_date")
    s = subscription_raw.agg(
        F.count_if(start.isNotNull() & ~is_open & end.isNotNull() & (end < start)).alias("spell_end_before_start"),
        F.count_if(start.isNull() | (~is_open & end.isNull())).alias("spell_date_unparsed"),
        F.count_if(tx.parse_money("mrr_eur").isNull()).alias("mrr_unparsed"),
    )
    o = order_raw.agg(
        F.count_if(tx.parse_iso_date("order_date").isNull()).alias("order_date_unparsed"),
        F.count_if(tx.parse_money("order_value_eur").isNull()).alias("order_value_missing"),
        F.count_if(
            ~F.coalesce(tx.lower_trim("order_status").isin(list(ORDER_STATUSES)), F.lit(False))
        ).alias("order_status_unknown"),
    )
    frames = []
    for frame in (r, s, o):
        frames.append(frame.unpivot([], frame.columns, "rule_name", "bad_rows"))
    return reduce(DataFrame.unionByName, frames)


#: Codes that the mappings know, by raw table and column; they match in any case.
KNOWN_CODES = {
    "restaurant_raw": {"market": (*MARKETS, *MARKETS.values())},
    "order_raw": {"order_status": ORDER_STATUSES, "order_channel": ("app", "web"), "fulfilment_type": ("delivery", "pickup")},
    "subscription_raw": {"end_type": ("active", "churn", "upgrade", "downgrade")},
}
#: Raw reference ids, and the table that lists them; case counts.
REFERENCES = {"subscription_raw": ("plan_id", "plan_raw"), "assignment_raw": ("campaign_id", "campaign_raw")}


def unmapped_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw category values and reference ids that no known code covers, with the rows that hold each.

    ``raw`` maps table names to raw tables. Each table is read once, whatever the number of its
    columns. Values are trimmed, null counts as empty, and codes are in lower case.
    """
    spark = raw["order_raw"].sparkSession
    codes = [(table, column, code.lower()) for table, columns in KNOWN_CODES.items() for column, known in columns.items() for code in known]
    known = spark.createDataFrame(codes, "table_name string, column_name string, value string")
    found = []
    for table in dict.fromkeys((*KNOWN_CODES, *REFERENCES)):
        values = {column: tx.lower_trim(column) for column in KNOWN_CODES.get(table, ())}
        if table in REFERENCES:
            column, listed_in = REFERENCES[table]
            values[column] = F.trim(column)
            ids = raw[listed_in].select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.trim(column).alias("value"))
            known = known.unionByName(ids)
        cells = F.array(*(F.struct(F.lit(name).alias("column_name"), F.coalesce(value, F.lit("")).alias("value")) for name, value in values.items()))
        found.append(
            raw[table].select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value")
            .agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
        )
    return reduce(DataFrame.unionByName, found).join(known, ["table_name", "column_name", "value"], "left_anti")


# ------------------------------------------------------------------ table profile


def calendar(spark: SparkSession, period: Period = DEFAULT_PERIOD, weekend_days=(5, 6, 7)) -> DataFrame:
    """Daily calendar of the span: year, quarter, month, weekday (Mon=1) and weekend flag."""
    day = F.col("date")
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(period.start), date_lit(period.cutoff), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select(
        "date",
        F.year(day).alias("year"),
        F.concat(F.lit("Q"), F.quarter(day)).alias("quarter"),
        F.month(day).alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "yyyy-MM").alias("year_month"),
        month_start(day).alias("month_start"),
        (F.weekday(day) + 1).alias("day_of_week"),
        (F.weekday(day) + 1).isin(list(weekend_days)).cast("int").alias("is_weekend"),
    )


def table_profile(tables: dict[str, DataFrame], counted: Mapping[str, DataFrame] = MappingProxyType({})) -> DataFrame:
    """Columns, rows and NULL cells of each table, one aggregate pass per table.

    ``counted`` may hold, in place of a table's rows, the number of NULL cells in each of them.
    """
    rows = []
    for name, df in tables.items():
        nulls = [F.count_if(F.col(c).isNull()) for c in df.columns]
        total = reduce(lambda a, b: a + b, nulls) if nulls else F.lit(0)
        if name in counted:
            total = F.coalesce(F.sum("null_cells"), F.lit(0))
        rows.append(
            counted.get(name, df).agg(F.count(F.lit(1)).alias("n_rows"), total.alias("n_null_cells")).select(
                F.lit(name).alias("table_name"),
                F.lit(len(df.columns)).alias("n_columns"),
                "n_rows",
                F.col("n_null_cells").cast("bigint").alias("n_null_cells"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


# ------------------------------------------------------------------ referential checks


def orphan_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clean orders whose account is not a clean account.

    Orders are counted per account before the anti-join, so the join sees
    one row per account and the hot account costs nothing extra.
    """
    per_account = orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    missing = per_account.join(accounts.select("restaurant_id"), "restaurant_id", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_accounts"),
    )


def orphan_spells(spells: DataFrame, plans: DataFrame, accounts: DataFrame) -> DataFrame:
    unknown_plan = spells.join(plans.select("plan_id"), "plan_id", "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_plan_rows")
    )
    unknown_account = spells.join(accounts.select("restaurant_id"), "restaurant_id", "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_account_rows")
    )
    return one_row(unknown_plan, unknown_account)


def orders_before_signup(orders: DataFrame, tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows dated before their account's signup, for orders and tickets."""
    signups = accounts.select("restaurant_id", "signup_date")

    def early(df: DataFrame, date_col: str, source: str) -> DataFrame:
        per_day = df.groupBy("restaurant_id", F.col(date_col).alias("day")).agg(F.count(F.lit(1)).alias("n"))
        hits = per_day.join(signups, "restaurant_id").where(F.col("day") < F.col("signup_date"))
        return hits.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("early_rows"),
            F.countDistinct("restaurant_id").alias("early_accounts"),
        ).select(F.lit(source).alias("source"), "early_rows", "early_accounts")

    return early(orders, "order_date", "orders").unionByName(early(tickets, "ticket_date", "tickets"))


def multiple_open_spells(spells: DataFrame) -> DataFrame:
    return (
        spells.where(F.col("end_date").isNull())
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("open_spells"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
        .where(F.col("open_spells") >= 2)
    )


def overlapping_spell_months(active: DataFrame) -> DataFrame:
    """Account-months with more than one spell active at month-end (should be none)."""
    return (
        active.groupBy("restaurant_id", "month")
        .agg(F.count(F.lit(1)).alias("active_spells"))
        .where(F.col("active_spells") >= 2)
    )


# ------------------------------------------------------------------ feed health


def late_and_resent_orders(order_raw: DataFrame) -> DataFrame:
    """Per source file: rows, late arrivals, exact copies and status corrections.

    Full-row copies collapse in a partial aggregate first; corrections are
    found on the distinct (order_id, loaded_at) versions, whose window is
    keyed by the near-unique order_id.
    """
    file_month = F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01")))
    versions = order_raw.groupBy(*order_raw.columns).agg(F.count(F.lit(1)).alias("n"))
    order_month = month_start(tx.parse_iso_date("order_date"))
    per_file = versions.groupBy("source_file").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(order_month < file_month, F.col("n"))), F.lit(0)).alias("late_rows"),
        F.sum(F.col("n") - 1).alias("copy_rows"),
    )
    distinct_versions = versions.select("order_id", "loaded_at", "source_file").distinct()
    first_seen = F.min("loaded_at").over(Window.partitionBy("order_id"))
    corrections = (
        distinct_versions.withColumn("first_seen", first_seen)
        .where(F.col("loaded_at") > F.col("first_seen"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("correction_rows"))
    )
    return per_file.join(corrections, "source_file", "left").select(
        "source_file",
        file_month.alias("file_month"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.col("copy_rows").cast("bigint").alias("copy_rows"),
        F.coalesce("correction_rows", F.lit(0)).cast("bigint").alias("correction_rows"),
    )
