"""Order analytics: volume, status mix, value bands, markets, weekdays, rankings.

Orders are the largest table and one chain account can hold a tenth of
them, so every report here aggregates orders first (partial aggregation
runs before the shuffle and collapses the hot account), and joins the much
smaller per-account result to the account table afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, Period
from spanmetrics.functions.dates import date_lit, month_index, month_sequence, weekday_monday_first
from spanmetrics.operators.ranking import global_positions, ntile_of_position

MONEY = "decimal(22,2)"
def zero_money():
    """A money-typed zero, for filling empty sums."""
    return F.lit(0).cast(MONEY)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator):
    """numerator / denominator as DOUBLE, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pct(numerator, denominator):
    return F.lit(100.0) * ratio(numerator, denominator)


def _all_rows():
    # Window over an already aggregated result whose row count is bounded by
    # a small dimension (statuses, bands, deciles, months).
    return Window.partitionBy()


# ------------------------------------------------------------------ per-account helpers


def gmv_by_account(completed: DataFrame) -> DataFrame:
    """restaurant_id, orders, gmv_eur over completed orders."""
    return completed.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value_eur").alias("gmv_eur")
    )


def completed_by_account_month(completed: DataFrame) -> DataFrame:
    """restaurant_id, month, orders, gmv_eur over completed orders."""
    return completed.groupBy("restaurant_id", F.col("order_month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value_eur").alias("gmv_eur")
    )


def gmv_drivers(completed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each month's change in GMV by market, split by what caused it.

    Accounts with orders in this month and the one before change it by their number of orders, at
    the earlier mean value, and by their mean order value. All others are new, returned or lost.
    Months without completed orders count as 0, and accounts without a row have an UNKNOWN market.
    """
    monthly = completed_by_account_month(completed)
    first = monthly.groupBy("restaurant_id").agg(F.min("month").alias("first_month"))
    last = monthly.agg(F.max("month").alias("last_month"), F.lit(1).alias("one"))
    none, money = F.lit(None), lambda x: F.coalesce(F.sum(x), F.lit(0)).cast(MONEY)
    months = (
        monthly.select("restaurant_id", "month", "orders", "gmv_eur", none.alias("before"), none.alias("gmv_before"))
        .union(monthly.select("restaurant_id", F.add_months("month", 1), none, none, "orders", "gmv_eur"))
        .groupBy("restaurant_id", "month")
        .agg(*(F.max(c).alias(c) for c in ("orders", "gmv_eur", "before", "gmv_before")))
        .withColumn("one", F.lit(1)).join(F.broadcast(last), "one").where("month <= last_month")  # one row
        .join(first, "restaurant_id")
        .join(accounts.select("restaurant_id", "market"), "restaurant_id", "left")
    )
    both = F.col("orders").isNotNull() & F.col("before").isNotNull()
    mean_before = F.col("gmv_before").cast("double") / F.col("before")
    is_new = F.col("month") == F.col("first_month")
    total = lambda x: F.coalesce(F.sum(F.when(both, x)), F.lit(0.0))
    return months.groupBy("month", F.coalesce("market", F.lit("UNKNOWN")).alias("market")).agg(
        money("gmv_eur").alias("gmv_eur"),
        (money("gmv_eur") - money("gmv_before")).cast(MONEY).alias("change_eur"),
        money(F.when(is_new, F.col("gmv_eur"))).alias("new_eur"),
        money(F.when(~is_new & F.col("before").isNull(), F.col("gmv_eur"))).alias("returned_eur"),
        (-money(F.when(F.col("orders").isNull(), F.col("gmv_before")))).cast(MONEY).alias("lost_eur"),
        total((F.col("orders") - F.col("before")) * mean_before).alias("volume_eur"),
        total(F.col("gmv_eur").cast("double") - F.col("orders") * mean_before).alias("order_value_eur"),
    )


# ------------------------------------------------------------------ exploration


def monthly_volume(completed: DataFrame) -> DataFrame:
    return (
        completed.groupBy(F.col("order_month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_value_eur").alias("gmv_eur"),
            F.countDistinct("restaurant_id").alias("accounts_with_orders"),
        )
        .select(
            "month",
            "orders",
            "gmv_eur",
            ratio("gmv_eur", "orders").alias("average_order_value_eur"),
            "accounts_with_orders",
        )
    )


def order_quality(orders: DataFrame) -> DataFrame:
    agg = orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value_eur").alias("order_value_eur")
    )
    return agg.select(
        "order_status",
        F.when(F.col("order_status") == "completed", "Included in GMV")
        .otherwise("Excluded from GMV")
        .alias("revenue_treatment"),
        "orders",
        (F.lit(100.0) * F.col("orders") / F.sum("orders").over(_all_rows())).alias("pct_orders"),
        "order_value_eur",
    )


# Order value bands: label and exclusive upper bound in EUR (last band open).
VALUE_BANDS = [
    ("A. Under EUR 15", 15),
    ("B. 15-30 EUR", 30),
    ("C. 30-50 EUR", 50),
    ("D. 50-100 EUR", 100),
    ("E. EUR 100 or more", None),
]


def order_value_bands(completed: DataFrame, bands=VALUE_BANDS) -> DataFrame:
    v = F.col("order_value_eur")
    band = None
    for label, upper in bands:
        if upper is None:
            band = band.otherwise(F.lit(label)) if band is not None else F.lit(label)
        else:
            cond = v < upper
            band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    agg = completed.groupBy(band.alias("order_value_band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value_eur").alias("gmv_eur")
    )
    return agg.select(
        "order_value_band",
        "orders",
        "gmv_eur",
        (F.lit(100.0) * F.col("gmv_eur").cast("double") / F.sum("gmv_eur").over(_all_rows()).cast("double")).alias("pct_gmv"),
    )


def market_and_channel(completed: DataFrame, accounts: DataFrame) -> DataFrame:
    per_account = completed.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_value_eur").alias("gmv_eur"),
        F.count_if(F.col("order_channel") == "app").alias("app_orders"),
        F.count_if(F.col("fulfilment_type") == "delivery").alias("delivery_orders"),
    )
    joined = per_account.join(accounts.select("restaurant_id", "market", "market_name"), "restaurant_id")
    agg = joined.groupBy("market").agg(
        F.max("market_name").alias("market_name"),
        F.sum("orders").alias("orders"),
        F.sum("gmv_eur").cast(MONEY).alias("gmv_eur"),
        F.sum("app_orders").alias("app_orders"),
        F.sum("delivery_orders").alias("delivery_orders"),
    )
    return agg.select(
        "market",
        "market_name",
        "orders",
        "gmv_eur",
        ratio("gmv_eur", "orders").alias("average_order_value_eur"),
        pct("app_orders", "orders").alias("pct_app"),
        pct("delivery_orders", "orders").alias("pct_delivery"),
    )


def top_accounts(completed: DataFrame, accounts: DataFrame, min_orders: int = 200, k: int = 15) -> DataFrame:
    """Top-k report: the limit is the feature, planned as TakeOrderedAndProject."""
    per_account = gmv_by_account(completed).where(F.col("orders") >= min_orders)
    return (
        per_account.join(accounts, "restaurant_id")
        .select(
            "restaurant_id",
            "restaurant_name",
            "market",
            "cuisine_type",
            "orders",
            "gmv_eur",
            ratio("gmv_eur", "orders").alias("average_order_value_eur"),
        )
        .orderBy(F.col("gmv_eur").desc(), F.col("restaurant_id").asc())
        .limit(k)
    )


def weekday_effect(completed: DataFrame) -> DataFrame:
    return completed.groupBy(weekday_monday_first("order_date").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("order_value_eur").cast("double")).alias("average_order_value_eur"),
    )


def weekday_by_market(completed: DataFrame, accounts: DataFrame) -> DataFrame:
    per_account = completed.groupBy(
        "restaurant_id", weekday_monday_first("order_date").alias("day_of_week")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value_eur").alias("gmv"))
    joined = per_account.join(accounts.select("restaurant_id", "market"), "restaurant_id")
    agg = joined.groupBy("market", "day_of_week").agg(
        F.sum("orders").alias("orders"), F.sum("gmv").alias("gmv")
    )
    return agg.select(
        "market",
        "day_of_week",
        "orders",
        ratio("gmv", "orders").alias("average_order_value_eur"),
        (F.lit(100.0) * F.col("orders") / F.sum("orders").over(Window.partitionBy("market"))).alias(
            "pct_of_market_orders"
        ),
    )


# ------------------------------------------------------------------ windows


def monthly_growth(completed: DataFrame) -> DataFrame:
    """Month-over-month, rolling and cumulative GMV over months with orders.

    The window runs over one row per month, bounded by the calendar span.
    """
    mv = monthly_volume(completed)
    by_month = Window.orderBy("month")
    prev = F.lag("gmv_eur").over(by_month)
    return mv.select(
        "month",
        "orders",
        "gmv_eur",
        prev.alias("previous_month_gmv"),
        (F.lit(100.0) * F.try_divide((F.col("gmv_eur") - prev).cast("double"), prev.cast("double"))).alias(
            "month_over_month_growth_pct"
        ),
        F.avg(F.col("gmv_eur").cast("double")).over(by_month.rowsBetween(-2, 0)).alias("rolling_3m_gmv"),
        F.sum("gmv_eur").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY).alias("cumulative_gmv"),
    )


def first_order_by_market(completed: DataFrame, accounts: DataFrame) -> DataFrame:
    first = completed.groupBy("restaurant_id").agg(
        F.min(F.struct("order_date", "order_id", "order_value_eur")).alias("first")
    )
    joined = first.join(accounts.select("restaurant_id", "market", "signup_date"), "restaurant_id")
    return joined.groupBy("market").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg(F.datediff("first.order_date", "signup_date").cast("double")).alias("days_to_first_order"),
        F.avg(F.col("first.order_value_eur").cast("double")).alias("first_order_value_eur"),
    )


def _account_gmv_with_market(completed: DataFrame, accounts: DataFrame) -> DataFrame:
    return gmv_by_account(completed).join(
        accounts.select("restaurant_id", "market", "restaurant_name"), "restaurant_id"
    )


def market_ranking(completed: DataFrame, accounts: DataFrame, k: int = 5) -> DataFrame:
    """Top-k ranks per market with each account's share of its market's GMV.

    The rank filter is planned as a window group limit, so each market keeps
    only its leading rows before the window shuffle; market totals come from
    a separate aggregate joined on market (one row per market code).
    """
    acct = _account_gmv_with_market(completed, accounts)
    ranked = acct.withColumn(
        "market_rank", F.rank().over(Window.partitionBy("market").orderBy(F.col("gmv_eur").desc()))
    ).where(F.col("market_rank") <= k)
    totals = acct.groupBy("market").agg(F.sum("gmv_eur").alias("market_gmv"))
    return ranked.join(totals, "market").select(
        "market",
        F.col("market_rank").cast("int").alias("market_rank"),
        "restaurant_id",
        "restaurant_name",
        "gmv_eur",
        pct("gmv_eur", "market_gmv").alias("market_gmv_share_pct"),
    )


def rank_variants(completed: DataFrame, accounts: DataFrame) -> DataFrame:
    """rank, dense_rank and row_number of every account within its market.

    Computed with exact distributed positions, so a market holding most
    accounts is still spread over many tasks.
    """
    acct = _account_gmv_with_market(completed, accounts).select("restaurant_id", "market", "gmv_eur")
    rows = global_positions(
        acct,
        [F.col("gmv_eur").desc(), F.col("restaurant_id").asc()],
        group_cols=["market"],
        position_col="row_pos",
        size_col="market_accounts",
    )
    values = acct.groupBy("market", "gmv_eur").agg(F.count(F.lit(1)).alias("ties"))
    value_ranks = global_positions(
        values,
        [F.col("gmv_eur").desc()],
        group_cols=["market"],
        sum_cols=["ties"],
        position_col="distinct_before",
        size_col="market_values",
    )
    return rows.join(value_ranks.select("market", "gmv_eur", "distinct_before", "before_ties"), ["market", "gmv_eur"]).select(
        "restaurant_id",
        "market",
        "gmv_eur",
        (F.col("before_ties") + 1).cast("int").alias("rank"),
        (F.col("distinct_before") + 1).cast("int").alias("dense_rank"),
        (F.col("row_pos") + 1).cast("int").alias("row_number"),
    )


def account_trend(
    completed: DataFrame, accounts: DataFrame, window: int = 3, threshold: float = 0.6, k: int = 20
) -> DataFrame:
    """Largest drops of the latest active month against the prior months' mean.

    Per-account windows run over at most one row per month of the span.
    """
    am = completed_by_account_month(completed)
    w = Window.partitionBy("restaurant_id").orderBy("month")
    trend = am.select(
        "restaurant_id",
        "month",
        "orders",
        F.avg(F.col("orders").cast("double")).over(w.rowsBetween(-window, -1)).alias("prior_3m_average"),
        F.row_number().over(Window.partitionBy("restaurant_id").orderBy(F.col("month").desc())).alias("recency"),
    ).where((F.col("recency") == 1) & F.col("prior_3m_average").isNotNull())
    dropped = trend.where(F.col("orders") < threshold * F.col("prior_3m_average")).select(
        "restaurant_id",
        F.col("month").alias("latest_month"),
        "orders",
        "prior_3m_average",
        (F.lit(100.0) * (F.col("orders") - F.col("prior_3m_average")) / F.col("prior_3m_average")).alias("change_pct"),
    )
    return (
        dropped.join(accounts.select("restaurant_id", "restaurant_name", "market"), "restaurant_id")
        .select("restaurant_id", "restaurant_name", "market", "latest_month", "orders", "prior_3m_average", "change_pct")
        .orderBy(F.col("change_pct").asc(), F.col("restaurant_id").asc())
        .limit(k)
    )


def _ordered_accounts(completed: DataFrame) -> DataFrame:
    return global_positions(
        gmv_by_account(completed).select("restaurant_id", "gmv_eur"),
        [F.col("gmv_eur").desc(), F.col("restaurant_id").asc()],
        position_col="position",
        size_col="accounts_total",
    )


def pareto_concentration(completed: DataFrame, buckets: int = 10) -> DataFrame:
    ranked = _ordered_accounts(completed).withColumn(
        "decile", ntile_of_position(F.col("position"), F.col("accounts_total"), buckets)
    )
    agg = ranked.groupBy("decile").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("gmv_eur").cast(MONEY).alias("gmv_eur")
    )
    total = F.sum("gmv_eur").over(_all_rows()).cast("double")
    cumulative = F.sum("gmv_eur").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    return agg.select(
        "decile",
        "accounts",
        "gmv_eur",
        (F.lit(100.0) * F.try_divide(F.col("gmv_eur").cast("double"), total)).alias("pct_gmv"),
        (F.lit(100.0) * F.try_divide(cumulative.cast("double"), total)).alias("cumulative_gmv_pct"),
    )


def top_share(completed: DataFrame, share: float = 0.2) -> DataFrame:
    ranked = _ordered_accounts(completed)
    in_top = F.col("position") < F.ceil(F.lit(share) * F.col("accounts_total"))
    agg = ranked.agg(
        F.count_if(in_top).alias("accounts"),
        F.coalesce(F.sum(F.when(in_top, F.col("gmv_eur"))), zero_money()).cast(MONEY).alias("gmv_eur"),
        F.sum("gmv_eur").alias("total"),
    )
    return agg.select(
        "accounts",
        "gmv_eur",
        (F.lit(100.0) * F.try_divide(F.col("gmv_eur").cast("double"), F.nullif(F.col("total"), zero_money()).cast("double"))).alias("pct_gmv"),
    )


# ------------------------------------------------------------------ calendar-based GMV


def month_calendar(spark, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One row per month start of the span (bounded: months of the period)."""
    return spark.range(1).select(
        F.explode(month_sequence(date_lit(period.start), date_lit(period.last_month))).alias("month")
    )


def monthly_gmv_calendar(completed: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Completed GMV per month of the span, 0 for months without orders."""
    cal = month_calendar(completed.sparkSession, period)
    gmv = completed.groupBy(F.col("order_month").alias("month")).agg(F.sum("order_value_eur").alias("gmv_eur"))
    return cal.join(gmv, "month", "left").select(
        "month", F.coalesce("gmv_eur", zero_money()).alias("gmv_eur")
    )


def gmv_ytd(completed: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    m = monthly_gmv_calendar(completed, period)
    w = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return m.select("month", "gmv_eur", F.sum("gmv_eur").over(w).cast(MONEY).alias("gmv_ytd_eur"))


def gmv_prior_year(completed: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    m = monthly_gmv_calendar(completed, period)
    prior = m.select(F.add_months("month", 12).alias("month"), F.col("gmv_eur").alias("gmv_prior_year_eur"))
    return m.join(prior, "month", "left").select(
        "month",
        "gmv_eur",
        "gmv_prior_year_eur",
        (F.lit(100.0) * F.try_divide((F.col("gmv_eur") - F.col("gmv_prior_year_eur")).cast("double"),
                                     F.col("gmv_prior_year_eur").cast("double"))).alias("yoy_pct"),
    )


def gmv_rolling_3m(completed: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Three calendar months by month index (a RANGE frame), so gaps count as zero."""
    m = monthly_gmv_calendar(completed, period)
    w = Window.orderBy(month_index("month")).rangeBetween(-2, 0)
    return m.select(
        "month",
        "gmv_eur",
        F.sum("gmv_eur").over(w).cast(MONEY).alias("gmv_3m_eur"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"),
    ).withColumn("gmv_3m_avg_eur", F.col("gmv_3m_eur").cast("double") / F.col("months_in_window"))


# DuckDB statements of the order reports over ``order_raw``, for independent
# checks of the Spark plans. Each starts from the clean order table.
def _over_clean_orders(select: str) -> str:
    from spanmetrics.plans.cleaning import CLEAN_ORDERS_SQL

    return f"WITH clean_orders AS ({CLEAN_ORDERS_SQL})\n{select}"


MONTHLY_VOLUME_SQL = _over_clean_orders("""
SELECT order_month AS month, count(*) AS orders, sum(order_value_eur) AS gmv_eur,
       CAST(sum(order_value_eur) AS DOUBLE) / count(*) AS average_order_value_eur,
       count(DISTINCT restaurant_id) AS accounts_with_orders
FROM clean_orders WHERE is_completed = 1
GROUP BY order_month
""")

ORDER_QUALITY_SQL = _over_clean_orders("""
SELECT order_status,
       CASE WHEN order_status = 'completed' THEN 'Included in GMV' ELSE 'Excluded from GMV' END
           AS revenue_treatment,
       count(*) AS orders,
       100.0 * count(*) / sum(count(*)) OVER () AS pct_orders,
       sum(order_value_eur) AS order_value_eur
FROM clean_orders
GROUP BY order_status
""")

WEEKDAY_EFFECT_SQL = _over_clean_orders("""
SELECT CAST(isodow(order_date) AS INTEGER) AS day_of_week, count(*) AS orders,
       avg(CAST(order_value_eur AS DOUBLE)) AS average_order_value_eur
FROM clean_orders WHERE is_completed = 1
GROUP BY 1
""")
