"""Spark session settings the reports are tuned for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock, adaptive execution with skew
# handling, Arrow for the few pandas steps, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let a join on (account, month) reuse a partitioning on account alone,
    # so per-account windows after it need no second exchange.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "spanmetrics",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the reports assume.

    ``checkpoint_dir`` is applied only when the cluster has not named one in
    ``spark.checkpoint.dir``; on a cluster that folder must be shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_location(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_location(spark: SparkSession) -> str | None:
    """The shared folder reliable checkpoints go to, or None if unset."""
    located = spark.sparkContext.getCheckpointDir()
    if located:
        return located
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_location(spark: SparkSession) -> str:
    location = checkpoint_location(spark)
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for reliable "
            "checkpoints (SparkContext.setCheckpointDir) before running this job"
        )
    return location


def shared_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh ``<checkpoint dir>/<kind>/<run id>`` path on the shared storage."""
    base = require_checkpoint_location(spark).rstrip("/")
    return f"{base}/{kind}/{uuid.uuid4().hex}"


def materialise(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written rows.

    Used before iterative fits, so each pass reads the stored rows instead of
    recomputing the cleaning and panel lineage, and a lost executor recomputes
    nothing before it.
    """
    require_checkpoint_location(df.sparkSession)
    return df.checkpoint(eager=True)
