"""Clean layer: one current, typed row per key, with bad rows quarantined.

Each ``flag_*`` function keeps every raw row and adds two columns: the rank
of the row within its key (1 = the row kept) and a quarantine reason (NULL
when the kept row parses). The clean table, the quarantine table and the
cleaning report are all projections of that one flagged frame, so the
expensive part (the dedupe shuffle) is planned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, OPEN_END_TEXTS, UNKNOWN_CUISINE_TEXTS, Period
from spanmetrics.functions import text as tx
from spanmetrics.functions.dates import date_lit, month_start
from spanmetrics.operators.dedupe import RANK_COL, greatest_first, rank_within_key

REASON_COL = "quarantine_reason"

CLEAN_ORDER_COLUMNS = [
    "order_id",
    "restaurant_id",
    "order_date",
    "order_value_eur",
    "order_channel",
    "fulfilment_type",
    "order_status",
    "order_month",
    "is_completed",
    "net_order_value_eur",
    "source_file",
    "loaded_at",
]

CLEAN_RESTAURANT_COLUMNS = [
    "restaurant_id",
    "restaurant_name",
    "market",
    "market_name",
    "city",
    "city_size",
    "cuisine_type",
    "is_chain",
    "acquisition_channel",
    "signup_date",
    "signup_month",
    "signup_cohort",
]

CLEAN_SUBSCRIPTION_COLUMNS = [
    "subscription_id",
    "restaurant_id",
    "plan_id",
    "start_date",
    "end_date",
    "discount_pct",
    "mrr_eur",
    "end_type",
    "churn_reason",
    "is_active",
    "is_churn",
    "start_month",
    "end_month",
    "tenure_days",
]

CLEAN_TICKET_COLUMNS = [
    "ticket_id",
    "restaurant_id",
    "ticket_date",
    "category",
    "resolution_hours",
    "satisfaction_score",
    "ticket_month",
]

CLEAN_ASSIGNMENT_COLUMNS = ["campaign_id", "restaurant_id", "assignment_group", "assigned_date"]

CLEAN_CAMPAIGN_COLUMNS = [
    "campaign_id",
    "campaign_name",
    "campaign_type",
    "start_date",
    "end_date",
    "budget_eur",
    "is_experiment",
]

CLEAN_PLAN_COLUMNS = ["plan_id", "plan_name", "monthly_price_eur", "commission_rate"]


@dataclass(frozen=True)
class Flagged:
    """All raw rows of one table with their dedupe rank and quarantine reason.

    Raw columns are carried as ``raw_<name>`` so parsed columns can reuse the
    raw names.
    """

    rows: DataFrame
    raw_columns: Sequence[str]
    clean_columns: Sequence[str]

    @property
    def kept(self) -> Column:
        return F.col(RANK_COL) == 1

    @property
    def clean(self) -> DataFrame:
        return self.rows.where(self.kept & F.col(REASON_COL).isNull()).select(*self.clean_columns)

    @property
    def quarantine(self) -> DataFrame:
        """Kept raw rows that failed a parse or rule, as raw text, with the reason."""
        return self.rows.where(self.kept & F.col(REASON_COL).isNotNull()).select(
            *[F.col(f"raw_{c}").alias(c) for c in self.raw_columns], F.col(REASON_COL)
        )


def cleaning_counts(flagged: Flagged) -> list[Column]:
    """Aggregates over all raw rows: read, dropped as duplicates and quarantined.

    For orders also the completed ones among the clean, and the distinct raw status texts, which
    are a few codes in a few spellings.
    """
    bad = F.col(REASON_COL).isNotNull()
    counts = [
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~flagged.kept).alias("rows_duplicate"),
        F.count_if(flagged.kept & bad).alias("rows_quarantined"),
    ]
    if "is_completed" in flagged.clean_columns:
        counts.append(F.count_if(flagged.kept & ~bad & (F.col("is_completed") == 1)).alias("completed"))
        counts.append(F.collect_set("raw_order_status").alias("statuses"))
    return counts


def _raw(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"raw_{c}") for c in columns]


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


# ---------------------------------------------------------------- orders


def order_columns() -> dict[str, Column]:
    """The clean columns of an order from its raw row, and why the row is unreadable, if it is."""
    order_date = tx.parse_iso_date("order_date")
    value = tx.parse_money("order_value_eur")
    status = tx.lower_trim("order_status")
    completed = (status == "completed").cast("int")
    return {
        "order_id": F.col("order_id"),
        "restaurant_id": F.col("restaurant_id"),
        "order_date": order_date,
        "order_value_eur": value,
        "order_channel": tx.lower_trim("order_channel"),
        "fulfilment_type": tx.lower_trim("fulfilment_type"),
        "order_status": status,
        "order_month": month_start(order_date),
        "is_completed": completed,
        "net_order_value_eur": F.when(completed == 1, value).otherwise(F.lit(0).cast("decimal(12,2)")),
        "source_file": F.col("source_file"),
        "loaded_at": F.col("loaded_at"),
        REASON_COL: _first_reason((order_date.isNull(), "order_date_unparsed"), (value.isNull(), "order_value_missing")),
    }


def latest_version_first() -> list[Column]:
    """Order of the versions of one order, the one that counts first."""
    return [F.col("loaded_at").desc(), F.col("order_status").desc_nulls_last()]


def parsed_order_columns(raw_columns: Sequence[str]) -> list[Column]:
    """The raw columns of an order as ``raw_<name>``, its clean columns and the quarantine reason."""
    return [*_raw(raw_columns), *(c.alias(name) for name, c in order_columns().items())]


def flag_orders(raw: DataFrame) -> Flagged:
    """Latest version of each order (latest loaded_at, then greatest status text), parsed.

    Rows that are equal in both are copies, so any of them may be kept, and reports read only
    the columns they need. A kept row whose date is not a valid yyyy-MM-dd, or whose value is
    missing or unreadable, goes to quarantine; its earlier versions do not come back.
    """
    raw_cols = raw.columns
    ranked = rank_within_key(raw, ["order_id"], latest_version_first())
    return Flagged(ranked.select(*parsed_order_columns(raw_cols), RANK_COL), raw_cols, CLEAN_ORDER_COLUMNS)


def clean_orders(raw: DataFrame) -> DataFrame:
    return flag_orders(raw).clean


def order_null_cells(raw: DataFrame) -> DataFrame:
    """``null_cells`` of every clean order. Only this number goes through the shuffle, not the order's columns."""
    columns = order_columns()
    nulls = sum((columns[c].isNull().cast("int") for c in CLEAN_ORDER_COLUMNS), F.lit(0))
    cells = raw.select("order_id", "loaded_at", "order_status", F.when(columns[REASON_COL].isNull(), nulls).alias("null_cells"))
    latest = rank_within_key(cells, ["order_id"], latest_version_first())
    return latest.where((F.col(RANK_COL) == 1) & F.col("null_cells").isNotNull()).select("null_cells")


# ---------------------------------------------------------------- restaurants


def flag_restaurants(raw: DataFrame) -> Flagged:
    """Current row per account (latest updated_at; ties to the greatest raw row), standardised."""
    raw_cols = raw.columns
    order = [F.col("updated_at").desc()] + greatest_first(
        [c for c in raw_cols if c not in ("restaurant_id", "updated_at")]
    )
    ranked = rank_within_key(raw, ["restaurant_id"], order)
    signup = tx.parse_mixed_date("signup_date")
    market = tx.market_code("market")
    cuisine = tx.placeholder_to("cuisine_type", UNKNOWN_CUISINE_TEXTS, None)
    rows = ranked.select(
        *_raw(raw_cols),
        F.col("restaurant_id"),
        F.trim("restaurant_name").alias("restaurant_name"),
        market.alias("market"),
        tx.market_name(market).alias("market_name"),
        tx.title_words("city").alias("city"),
        tx.lower_trim("city_size").alias("city_size"),
        F.coalesce(F.initcap(cuisine), F.lit("Unknown")).alias("cuisine_type"),
        F.col("is_chain"),
        F.coalesce(tx.blank_to_null("acquisition_channel"), F.lit("Unknown")).alias("acquisition_channel"),
        signup.alias("signup_date"),
        month_start(signup).alias("signup_month"),
        F.date_format(signup, "yyyy-MM").alias("signup_cohort"),
        F.col(RANK_COL),
        _first_reason((signup.isNull(), "signup_date_unparsed")).alias(REASON_COL),
    )
    return Flagged(rows, raw_cols, CLEAN_RESTAURANT_COLUMNS)


def clean_restaurants(raw: DataFrame) -> DataFrame:
    return flag_restaurants(raw).clean


def unmapped_market_values(raw: DataFrame) -> DataFrame:
    """Raw market texts that no mapping covers, with how many raw rows carry each."""
    return (
        raw.where(tx.market_code("market") == "UNMAPPED")
        .groupBy(F.col("market").alias("raw_market"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------- subscriptions


def _open_end(col: str) -> Column:
    t = F.trim(F.col(col))
    return t.isNull() | F.lower(t).isin(list(OPEN_END_TEXTS))


def flag_subscriptions(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> Flagged:
    """Typed spells with flags, months and tenure; bad dates or end before start quarantined."""
    raw_cols = raw.columns
    ranked = rank_within_key(raw, ["subscription_id"], greatest_first([c for c in raw_cols if c != "subscription_id"]))
    start = tx.parse_iso_date("start_date")
    is_open = _open_end("end_date")
    end = F.when(~is_open, tx.parse_iso_date("end_date"))
    end_type = tx.lower_trim("end_type")
    cutoff = date_lit(period.cutoff)
    rows = ranked.select(
        *_raw(raw_cols),
        F.col("subscription_id"),
        F.col("restaurant_id"),
        F.trim("plan_id").alias("plan_id"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.col("discount_pct"),
        tx.parse_money("mrr_eur").alias("mrr_eur"),
        end_type.alias("end_type"),
        tx.blank_to_null("churn_reason").alias("churn_reason"),
        is_open.cast("int").alias("is_active"),
        (end_type == "churn").cast("int").alias("is_churn"),
        month_start(start).alias("start_month"),
        month_start(end).alias("end_month"),
        F.datediff(F.coalesce(end, cutoff), start).alias("tenure_days"),
        F.col(RANK_COL),
        _first_reason(
            (start.isNull(), "start_date_unparsed"),
            (~is_open & end.isNull(), "end_date_unparsed"),
            (end < start, "end_before_start"),
        ).alias(REASON_COL),
    )
    return Flagged(rows, raw_cols, CLEAN_SUBSCRIPTION_COLUMNS)


def clean_subscriptions(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return flag_subscriptions(raw, period).clean


# ---------------------------------------------------------------- tickets


def flag_tickets(raw: DataFrame) -> Flagged:
    raw_cols = raw.columns
    ranked = rank_within_key(raw, ["ticket_id"], greatest_first([c for c in raw_cols if c != "ticket_id"]))
    day = tx.parse_iso_date("ticket_date")
    rows = ranked.select(
        *_raw(raw_cols),
        "ticket_id",
        "restaurant_id",
        day.alias("ticket_date"),
        tx.lower_trim("category").alias("category"),
        "resolution_hours",
        "satisfaction_score",
        month_start(day).alias("ticket_month"),
        F.col(RANK_COL),
        _first_reason((day.isNull(), "ticket_date_unparsed")).alias(REASON_COL),
    )
    return Flagged(rows, raw_cols, CLEAN_TICKET_COLUMNS)


def clean_tickets(raw: DataFrame) -> DataFrame:
    return flag_tickets(raw).clean


# ---------------------------------------------------------------- campaigns, plans, assignments


def flag_assignments(raw: DataFrame) -> Flagged:
    """One row per (campaign, account): earliest assigned date, then smallest group text."""
    raw_cols = raw.columns
    campaign = F.trim("campaign_id")
    group = tx.lower_trim("assignment_group")
    assigned = tx.parse_iso_date("assigned_date")
    typed = raw.select(
        *_raw(raw_cols),
        campaign.alias("campaign_id"),
        F.col("restaurant_id"),
        group.alias("assignment_group"),
        assigned.alias("assigned_date"),
    )
    ranked = rank_within_key(
        typed,
        ["campaign_id", "restaurant_id"],
        [F.col("assigned_date").asc_nulls_last(), F.col("assignment_group").asc_nulls_last()]
        + [F.col(f"raw_{c}").asc_nulls_last() for c in raw_cols],
    )
    rows = ranked.withColumn(
        REASON_COL, _first_reason((F.col("assigned_date").isNull(), "assigned_date_unparsed"))
    )
    return Flagged(rows, raw_cols, CLEAN_ASSIGNMENT_COLUMNS)


def clean_assignments(raw: DataFrame) -> DataFrame:
    return flag_assignments(raw).clean


def clean_campaigns(raw: DataFrame) -> DataFrame:
    """Campaigns with their dates typed; otherwise as given (a fixed, tiny table)."""
    return raw.select(
        F.trim("campaign_id").alias("campaign_id"),
        "campaign_name",
        "campaign_type",
        tx.parse_iso_date("start_date").alias("start_date"),
        tx.parse_iso_date("end_date").alias("end_date"),
        "budget_eur",
        "is_experiment",
    )


def clean_plans(raw: DataFrame) -> DataFrame:
    """The price list with a trimmed plan key (a fixed, tiny table)."""
    return raw.select(
        F.trim("plan_id").alias("plan_id"), "plan_name", "monthly_price_eur", "commission_rate"
    )


# DuckDB statement of the clean order table over ``order_raw``, used to check
# the Spark job independently: latest loaded_at per order (ties to the
# greatest status text), strict ISO date, money text with a trailing ' EUR'
# or a decimal comma; unreadable rows are left out.
CLEAN_ORDERS_SQL = """
WITH latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY loaded_at DESC, order_status DESC NULLS LAST
    ) AS version_rank
    FROM order_raw
), parsed AS (
    SELECT
        order_id,
        restaurant_id,
        CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
        TRY_CAST(replace(regexp_replace(trim(order_value_eur), ' EUR$', ''), ',', '.') AS DECIMAL(12, 2))
            AS order_value_eur,
        lower(trim(order_channel)) AS order_channel,
        lower(trim(fulfilment_type)) AS fulfilment_type,
        lower(trim(order_status)) AS order_status,
        source_file,
        loaded_at
    FROM latest
    WHERE version_rank = 1
)
SELECT
    order_id, restaurant_id, order_date, order_value_eur, order_channel, fulfilment_type, order_status,
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CAST(order_status = 'completed' AS INTEGER) AS is_completed,
    CASE WHEN order_status = 'completed' THEN order_value_eur ELSE CAST(0 AS DECIMAL(12, 2)) END
        AS net_order_value_eur,
    source_file, loaded_at
FROM parsed
WHERE order_date IS NOT NULL AND order_value_eur IS NOT NULL
"""
