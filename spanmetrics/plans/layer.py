"""The stored clean layer: every clean table, written once and published together.

Reports take the layer's folder in place of the raw one. They then read the clean tables and
only the columns and months that they need, and do not clean the raw rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from spanmetrics.plans.tables import Tables
from spanmetrics.sources import sinks
from spanmetrics.sources.versions import new_folder, publish_next

#: Settings of the caller's session that the writing session takes over.
TAKEN_OVER = ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")
REPORT = "table_name string, rows_in long, rows_duplicate long, rows_quarantined long, rows_out long, completed_share double, distinct_statuses long"


def build_clean_layer(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the clean tables of ``data_dir`` and publish them under ``root``; the cleaning report.

    The report's counts are observed while the tables are written.
    """
    # A session that has observed anything can't be sent to executors, which Spark's fitted models need.
    writing = spark.newSession()
    for name in TAKEN_OVER:
        writing.conf.set(name, spark.conf.get(name))
    t, folder = Tables(writing, data_dir), f"{root}/{new_folder()}"
    parts, report = {"raw": t.raw_dir}, []
    for name, flagged in t.flagged().items():
        counts, parts[name] = Observation(), f"{folder}/{name}"
        sinks.write_flagged(flagged, parts[name], ("order_month",) if name == "orders" else (), counts)
        n = counts.get
        clean = n["rows_in"] - n["rows_duplicate"] - n["rows_quarantined"]
        share = (n["completed"] / clean if clean else None, len(n["statuses"])) if name == "orders" else (None, None)
        report.append((name, n["rows_in"], n["rows_duplicate"], n["rows_quarantined"], clean, *share))
    publish_next(spark, root, parts)
    return spark.createDataFrame(report, REPORT)


def add_shared_tables(spark: SparkSession, root: str) -> None:
    """Add the tables that many reports derive from all orders to the layer under ``root``, each computed once."""
    for name in ("order_activity", "features", "experiment"):
        t, path = Tables(spark, root), f"{root}/{new_folder()}"
        getattr(t, name).write.parquet(path)
        publish_next(spark, root, t.stored | {name: path})
