"""Reading input tables and cutting lineage through the shared run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanmetrics.session import shared_run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and continue from the written rows.

    A lost executor then costs one stage and not the whole lineage, and later
    steps that use the rows more than once read them instead of computing again.
    """
    spark = df.sparkSession
    path = shared_run_folder(spark, kind)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
