"""Monthly volume kept current from the order stream, without cleaning the orders again.

Beside the volume lies the version that counts of every order, as each micro-batch brought it:
batches add to these files and never rewrite them. For each order that a batch names, this gives
the version that counted until now and the one that counts from now on; the difference goes to
the totals of the account and month. So a late row adds to its order month, a refund takes the
order's value out again, and a copy changes nothing. Of the totals and of the result only
touched months are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmetrics.operators.marks import MARKED, key_marks, with_marks
from spanmetrics.plans.cleaning import REASON_COL, order_columns
from spanmetrics.plans.orders import MONEY, ratio
from spanmetrics.session import require_checkpoint_location
from spanmetrics.sources.versions import new_folder, publish, published_parts
from spanmetrics.streaming.orders import month_name, read_months, read_order_stream, start_query, write_months


def order_versions(raw: DataFrame) -> DataFrame:
    """order_id and ``version`` of every raw row; the greatest version of an order is the current one."""
    parsed = order_columns()
    return raw.select("order_id", F.struct(
        "loaded_at", "order_status",
        parsed["order_month"].alias("month"), "restaurant_id", parsed["order_value_eur"].alias("value"),
        (parsed[REASON_COL].isNull() & F.coalesce(parsed["is_completed"] == 1, F.lit(False))).alias("counts"),
    ).alias("version"))


def volume_changes(fresh: DataFrame, earlier: DataFrame) -> DataFrame:
    """Change of completed orders and their value by month and account that ``fresh`` versions bring.

    ``earlier`` holds all earlier versions of their orders, and may hold other orders.
    """
    both = fresh.withColumn("fresh", F.lit(True)).unionByName(earlier.withColumn("fresh", F.lit(False)))
    orders = both.groupBy("order_id").agg(
        F.max("version").alias("now"), F.max(F.when(~F.col("fresh"), F.col("version"))).alias("before"), F.max("fresh").alias("named")
    ).where("named")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))
    value = F.when(F.col("x.sign") > 0, F.col("x.v.value")).otherwise(-F.col("x.v.value"))
    return orders.select(F.explode(signed).alias("x")).where("x.v.counts").groupBy("x.v.month", "x.v.restaurant_id").agg(
        F.sum("x.sign").alias("orders"), F.sum(value).cast(MONEY).alias("gmv_eur")
    )


def add_orders(spark: SparkSession, volume_dir: str, raw: DataFrame, version: int) -> None:
    """Add the order rows of one batch to the stored volume; a replay of the batch counts once."""
    seen_dir, fresh = f"{volume_dir}/orders", order_versions(raw)
    held = (published_parts(spark, seen_dir, below=version) or (0, {}))[1]
    path = f"{seen_dir}/{new_folder()}"
    fresh.write.parquet(path)
    fresh = spark.read.schema(fresh.schema).parquet(path)
    earlier = with_marks(read_months(spark, held, fresh), "order_id", key_marks(fresh, "order_id")).where(MARKED).drop(MARKED)
    _add_changes(spark, volume_dir, volume_changes(fresh, earlier), version)
    publish(spark, seen_dir, version, held | {str(version): path})


def _add_changes(spark: SparkSession, volume_dir: str, changes: DataFrame, version: int) -> None:
    """Add one batch to the totals by account and month, and refresh the months it touched."""
    totals_dir = f"{volume_dir}/totals"
    changes = changes.checkpoint(eager=True)  # the orders are compared once
    touched = {r["part"] for r in changes.select(month_name("month").alias("part")).distinct().collect()}  # one row a month

    def replace(root: str, fresh) -> dict[str, str]:
        held = (published_parts(spark, root, below=version) or (0, {}))[1]
        rows = fresh({name: path for name, path in held.items() if name in touched})
        parts = write_months(rows.withColumn("part", month_name("month")), root, held, touched)
        publish(spark, root, version, parts)
        return {name: path for name, path in parts.items() if name in touched}

    summed = lambda parts: (
        read_months(spark, parts, changes).unionByName(changes).groupBy("month", "restaurant_id")
        .agg(F.sum("orders").alias("orders"), F.sum("gmv_eur").cast(MONEY).alias("gmv_eur")).where("orders <> 0")
    )
    totals = replace(totals_dir, summed)
    replace(volume_dir, lambda _: monthly_volume_of_totals(read_months(spark, totals, changes)).coalesce(1))


def monthly_volume_of_totals(totals: DataFrame) -> DataFrame:
    """The monthly volume report from completed orders by month and account."""
    return totals.groupBy("month").agg(
        F.sum("orders").alias("orders"), F.sum("gmv_eur").cast(MONEY).alias("gmv_eur"), F.count("*").alias("accounts_with_orders")
    ).select("month", "orders", "gmv_eur", ratio("gmv_eur", "orders").alias("average_order_value_eur"), "accounts_with_orders")


def start_monthly_volume(
    spark: SparkSession, landing_dir: str, volume_dir: str, checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True
):
    """Start the stream from ``landing_dir`` into the stored monthly volume; return the query."""
    require_checkpoint_location(spark)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        add_orders(batch.sparkSession, volume_dir, batch, batch_id)

    return start_query(read_order_stream(spark, landing_dir, files_per_batch), add_batch, checkpoint_dir, available_now)


def current_monthly_volume(spark: SparkSession, volume_dir: str) -> DataFrame:
    """The stored monthly volume after the last finished micro-batch."""
    like = monthly_volume_of_totals(spark.createDataFrame([], f"month date, restaurant_id long, orders long, gmv_eur {MONEY}"))
    return read_months(spark, (published_parts(spark, volume_dir) or (0, {}))[1], like)
