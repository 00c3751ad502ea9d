"""How order files loaded later restate the months before them.

Every version of an order that outlives its load counts from that load until the one that
replaces it. So an order is a few signed changes in time, and running sums of the changes
give each month's state after every load, without cleaning the orders anew for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, Period
from spanmetrics.functions.dates import date_lit
from spanmetrics.operators.spells import account_month_spells
from spanmetrics.plans.cleaning import REASON_COL, order_columns
from spanmetrics.plans.orders import MONEY


def signed_versions(raw: DataFrame) -> DataFrame:
    """Every readable order version that outlives its ``as_of``, once with sign 1 and once with -1.

    ``raw`` holds raw order rows with ``as_of``, the first time at which a row is known. The
    version counts from there, and no longer from the ``as_of`` of the one that replaces it.
    ``value`` carries the sign, and is 0 for orders that are not completed.
    """
    parsed = order_columns()
    history = Window.partitionBy("order_id").orderBy("loaded_at", F.col("status_text").asc_nulls_first())
    lasting = (
        raw.select(
            "order_id", "loaded_at", "as_of", "restaurant_id", F.col("order_status").alias("status_text"),
            parsed["order_month"].alias("month"),
            parsed[REASON_COL].isNull().alias("readable"),
            F.coalesce(parsed["is_completed"], F.lit(0)).alias("completed"),
            parsed["net_order_value_eur"].alias("value"),
        )
        .withColumn("until", F.lead("as_of").over(history))
        .where("readable and (until is null or until > as_of)")
    )
    event = lambda time, sign: F.struct(F.col(time).alias("as_of"), F.lit(sign).alias("sign"))
    changes = lasting.withColumn("event", F.explode(F.array(event("as_of", 1), event("until", -1))))
    signed = F.when(F.col("event.sign") > 0, F.col("value")).otherwise(-F.col("value"))
    return changes.where("event.as_of is not null").select(
        "month", "restaurant_id", F.col("event.as_of").alias("as_of"), (F.col("event.sign") * F.col("completed")).alias("orders"), signed.alias("value")
    )


def gmv_restatements(raw: DataFrame) -> DataFrame:
    """Completed orders and GMV of each order month as known after every load.

    A load is the latest ``loaded_at`` of a source file. A month is listed from the first load
    after which it has a readable order, of any status; ``restated_eur`` is the change of its
    GMV since the load before.
    """
    finished = raw.groupBy("source_file").agg(F.max("loaded_at").alias("finished"))
    # One row that holds one time for each source file.
    loads = F.broadcast(finished.agg(F.sort_array(F.collect_set("finished")).alias("loads"), F.lit(1).alias("one")))
    timed = raw.withColumn("one", F.lit(1)).join(loads, "one").withColumn("as_of", F.expr("filter(loads, x -> x >= loaded_at)[0]"))
    changes = signed_versions(timed).groupBy("month", "as_of").agg(F.sum("orders").alias("orders"), F.sum("value").alias("value"))
    # From here on there is one row for each month and load at most. A month's first change is its first order.
    listed = (
        changes.groupBy("month").agg(F.min("as_of").alias("first"), F.lit(1).alias("one"))
        .join(loads, "one")
        .select("month", F.explode(F.expr("filter(loads, x -> x >= first)")).alias("as_of"))
    )
    so_far = Window.partitionBy("month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0)
    return listed.join(changes, ["month", "as_of"], "left").select(
        "as_of",
        "month",
        F.sum(F.coalesce("orders", zero)).over(so_far).alias("orders"),
        F.sum(F.coalesce("value", zero.cast(MONEY))).over(so_far).cast(MONEY).alias("gmv_eur"),
        F.coalesce("value", zero).cast(MONEY).alias("restated_eur"),
    )


def account_invoices(raw: DataFrame, active: DataFrame, plans: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Monthly bills: subscription, commission on the month's orders, and corrections of earlier bills.

    A month is billed at the start of the 2nd of the next one, from the orders loaded before. An
    order that is late, refunded or cancelled changes the value of a month already billed; the
    next bill corrects the commission on it, at that month's rate. ``active`` are spell-months;
    orders of months without one are not billed.
    """
    billed_with = F.trunc(F.col("loaded_at") - F.expr("interval 1 day"), "month")
    rates = plans.select("plan_id", F.col("commission_rate").alias("rate")).dropDuplicates(["plan_id"])
    billable = account_month_spells(active).join(rates, "plan_id", "left").select(
        "restaurant_id", "month", "mrr_eur", F.coalesce("rate", F.lit(0.0)).alias("rate")
    )
    changes = (
        signed_versions(raw.withColumn("as_of", billed_with))
        .groupBy("restaurant_id", "month", F.greatest("as_of", "month").alias("bill"))
        .agg(F.sum("value").alias("value"))
        .where((F.col("value") != 0) & (F.col("bill") <= date_lit(period.last_month)))
        .join(billable.select("restaurant_id", "month", "rate"), ["restaurant_id", "month"])
    )
    amount, own = F.col("rate") * F.col("value").cast("double"), F.col("month") == F.col("bill")
    zero = F.lit(0.0)
    commissions = changes.select(
        F.col("bill").alias("month"), "restaurant_id", F.lit(0).cast(MONEY).alias("subscription_eur"),
        F.when(own, amount).otherwise(zero).alias("commission_eur"), F.when(own, zero).otherwise(amount).alias("corrections_eur"),
    )
    subscriptions = billable.select("month", "restaurant_id", F.col("mrr_eur").cast(MONEY).alias("subscription_eur"), zero.alias("commission_eur"), zero.alias("corrections_eur"))
    parts = ("subscription_eur", "commission_eur", "corrections_eur")
    bills = subscriptions.unionByName(commissions).groupBy("month", "restaurant_id").agg(*(F.sum(p).alias(p) for p in parts))
    return bills.select(
        "month", "restaurant_id", F.coalesce("subscription_eur", F.lit(0)).cast(MONEY).alias("subscription_eur"), "commission_eur", "corrections_eur",
        (F.coalesce("subscription_eur", F.lit(0)).cast("double") + F.col("commission_eur") + F.col("corrections_eur")).alias("total_eur"),
    )


# DuckDB statement of the same report: for every load, clean the orders loaded until then.
GMV_RESTATEMENTS_SQL = """
WITH loads AS (
    SELECT DISTINCT as_of FROM (SELECT max(loaded_at) AS as_of FROM order_raw GROUP BY source_file)
), versions AS (
    SELECT as_of, order_date, order_value_eur, lower(trim(order_status)) = 'completed' AS completed, row_number() OVER (
        PARTITION BY as_of, order_id ORDER BY loaded_at DESC, order_status DESC NULLS LAST
    ) AS version_rank
    FROM order_raw JOIN loads ON loaded_at <= as_of
), parsed AS (
    SELECT as_of, completed,
        CAST(date_trunc('month', try_strptime(order_date, '%Y-%m-%d')) AS DATE) AS month,
        TRY_CAST(replace(regexp_replace(trim(order_value_eur), ' EUR$', ''), ',', '.') AS DECIMAL(12, 2)) AS value
    FROM versions WHERE version_rank = 1
), state AS (
    SELECT as_of, month, count(*) FILTER (completed) AS orders, coalesce(sum(value) FILTER (completed), 0) AS gmv_eur
    FROM parsed WHERE month IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT loads.as_of, month FROM (SELECT month, min(as_of) AS first FROM state GROUP BY month) JOIN loads ON loads.as_of >= first
), filled AS (
    SELECT as_of, month, coalesce(orders, 0) AS orders, CAST(coalesce(gmv_eur, 0) AS DECIMAL(22, 2)) AS gmv_eur
    FROM listed LEFT JOIN state USING (as_of, month)
)
SELECT *, CAST(gmv_eur - coalesce(lag(gmv_eur) OVER (PARTITION BY month ORDER BY as_of), 0) AS DECIMAL(22, 2)) AS restated_eur
FROM filled
"""
