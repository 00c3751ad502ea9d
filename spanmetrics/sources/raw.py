"""Declared schemas and readers for the raw extracts.

Raw tables are read with an explicit schema (never inferred) so a new file
with an odd first row cannot change column types. Text columns stay text;
the cleaning jobs parse them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESTAURANT_RAW = T.StructType(
    [
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("city_size", T.StringType()),
        T.StructField("cuisine_type", T.StringType()),
        T.StructField("is_chain", T.IntegerType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

PLAN_RAW = T.StructType(
    [
        T.StructField("plan_id", T.StringType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("monthly_price_eur", T.DoubleType()),
        T.StructField("commission_rate", T.DoubleType()),
    ]
)

SUBSCRIPTION_RAW = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("plan_id", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("mrr_eur", T.StringType()),
        T.StructField("end_type", T.StringType()),
        T.StructField("churn_reason", T.StringType()),
    ]
)

ORDER_RAW = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_value_eur", T.StringType()),
        T.StructField("order_channel", T.StringType()),
        T.StructField("fulfilment_type", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Columns of one monthly order file as the source system exports it; the
# loader adds source_file and loaded_at.
ORDER_FILE_COLUMNS = T.StructType(ORDER_RAW.fields[:7])

TICKET_RAW = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("ticket_date", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("resolution_hours", T.DoubleType()),
        T.StructField("satisfaction_score", T.IntegerType()),
    ]
)

CAMPAIGN_RAW = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("campaign_type", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("budget_eur", T.DoubleType()),
        T.StructField("is_experiment", T.IntegerType()),
    ]
)

ASSIGNMENT_RAW = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("assignment_group", T.StringType()),
        T.StructField("assigned_date", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "restaurant_raw": RESTAURANT_RAW,
    "plan_raw": PLAN_RAW,
    "subscription_raw": SUBSCRIPTION_RAW,
    "order_raw": ORDER_RAW,
    "ticket_raw": TICKET_RAW,
    "campaign_raw": CAMPAIGN_RAW,
    "assignment_raw": ASSIGNMENT_RAW,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_order_files(
    spark: SparkSession, folder: str, file_format: str = "csv", pattern: str = "orders_*"
) -> DataFrame:
    """Union every monthly order file of ``folder``; new files join on the next run.

    ``source_file`` is the file name and ``loaded_at`` the file's modification
    time, both taken from Spark's hidden file metadata, so no listing or loop
    runs on the driver.
    """
    reader = spark.read.schema(ORDER_FILE_COLUMNS).option("pathGlobFilter", pattern)
    if file_format == "csv":
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
    frame = reader.format(file_format).load(folder)
    return frame.select(
        *[F.col(f.name) for f in ORDER_FILE_COLUMNS.fields],
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()).alias("loaded_at"),
    )
