"""Writers for clean tables, their quarantine, the feature panel, models and report exports.

Every write goes to a folder of its own and is then published (``versions``), so running a job
again replaces its table for readers and never removes or doubles what was there. Each writer
returns the table read back from storage, so a caller continues from the written data rather
than from the lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanmetrics.plans.cleaning import REASON_COL, Flagged, cleaning_counts
from spanmetrics.sources.versions import new_folder, publish_next, published_parts

#: Results that are exported side by side.
AT_A_TIME = 8


def store_table(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table under ``root`` and publish it there."""
    path = f"{root}/{new_folder()}"
    df.write.partitionBy(*partition_by).parquet(path)
    publish_next(df.sparkSession, root, {"table": path})
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    """The table last published under ``root``."""
    return spark.read.parquet(published_parts(spark, root)[1]["table"])


def write_flagged(flagged: Flagged, path: str, partition_by: Sequence[str] = (), counts: Observation | None = None) -> None:
    """Write clean rows and quarantined ones (raw text and reason) in one pass, side by side.

    ``counts``, if given, observes the ``cleaning_counts`` of all raw rows on the way.
    """
    rows = flagged.rows if counts is None else flagged.rows.observe(counts, *cleaning_counts(flagged))
    bad = F.col(REASON_COL).isNotNull()
    rows.where(flagged.kept).select(
        F.when(bad, "quarantine").otherwise("clean").alias("state"),
        *flagged.clean_columns,
        *(F.when(bad, F.col(f"raw_{c}")).alias(f"raw_{c}") for c in flagged.raw_columns),
        REASON_COL,
    ).write.partitionBy("state", *partition_by).parquet(path)


def _written(flagged: Flagged, path: str, state: str, columns: Sequence[str]) -> DataFrame:
    schema = T.StructType([*flagged.rows.select(*columns).schema.fields, T.StructField("state", T.StringType())])
    return flagged.rows.sparkSession.read.schema(schema).parquet(path).where(F.col("state") == state).select(*columns)


def read_clean(flagged: Flagged, path: str) -> DataFrame:
    """The clean rows that ``write_flagged`` wrote to ``path``; ``flagged`` gives their columns."""
    return _written(flagged, path, "clean", flagged.clean_columns)


def read_quarantine(flagged: Flagged, path: str) -> DataFrame:
    """The quarantined rows in ``path`` as raw text, with the reason."""
    found = _written(flagged, path, "quarantine", [*(f"raw_{c}" for c in flagged.raw_columns), REASON_COL])
    return found.toDF(*flagged.raw_columns, REASON_COL)


def store_flagged(flagged: Flagged, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a clean table with its quarantine under ``root`` and publish it there."""
    path = f"{root}/{new_folder()}"
    write_flagged(flagged, path, partition_by)
    publish_next(flagged.rows.sparkSession, root, {"table": path})
    return read_clean(flagged, path)


def store_keyed(df: DataFrame, root: str, cluster_by: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    """Store a table clustered by key: rows of one key land in one file, sorted."""
    return store_table(df.repartition(*cluster_by).sortWithinPartitions(*sort_by), root)


def export_results(results: Mapping[str, Callable[[], DataFrame]], output_dir: str, formats: Sequence[str] = ("csv", "json")) -> DataFrame:
    """Write every named result to <output_dir>/<format>/<name>/ and list what was written.

    ``output_dir`` is new or has no such results yet. Each result is computed once and kept as
    Parquet in ``<output_dir>/parquet``; CSV (with a header) and JSON lines are written from
    there, by Spark itself. Results are small next to their tables, so several are worked on at a
    time. The listing counts the rows read back from each written folder, so it doubles as a
    check of the export.
    """

    def export(name: str) -> list[tuple[str, str, str, int]]:
        df = results[name]()
        spark, held, written = df.sparkSession, f"{output_dir}/parquet/{name}", []
        df.write.parquet(held)
        rows = spark.read.schema(df.schema).parquet(held)
        for fmt in formats:
            path = f"{output_dir}/{fmt}/{name}"
            rows.write.option("header", True).format(fmt).save(path)
            written.append((name, fmt, path, spark.read.schema(df.schema).option("header", True).format(fmt).load(path).count()))
        return written

    with ThreadPoolExecutor(AT_A_TIME) as pool:
        listed = [row for rows in pool.map(export, results) for row in rows]
    return SparkSession.active().createDataFrame(listed, "result string, format string, path string, rows long")
