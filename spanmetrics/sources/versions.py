"""Tables that are published as a whole, however many folders they consist of.

Under ``root`` every write gets a folder of its own, and ``root/published`` lists the finished
versions: a number, and the folder behind each part (a month of a table, or a table of a
schema). Readers take all parts of one version. They never see a half-written or mixed set,
whether a writer is still busy or was lost, and a new version can go on using folders of the
one before it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PUBLISHED = "version long, parts map<string,string>, published_at double"


def new_folder() -> str:
    """Name of a folder that no other write uses."""
    return f"data-{uuid.uuid4().hex}"


def published_parts(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, dict[str, str]] | None:
    """Number and parts of the latest version (of those under ``below``), or None before the first.

    Of a version that was published again, as after a replay, the last one counts.
    """
    listed = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/published")
    if not listed.getFileSystem(spark._jsc.hadoopConfiguration()).exists(listed):
        return None
    published = spark.read.schema(PUBLISHED).parquet(f"{root}/published")
    if below is not None:
        published = published.where(F.col("version") < below)
    found = published.orderBy(F.desc("version"), F.desc("published_at")).first()
    here = lambda folder: folder if folder.startswith("/") or "://" in folder else f"{root}/{folder}"
    return found and (found["version"], {name: here(folder) for name, folder in found["parts"].items()})


def publish(spark: SparkSession, root: str, version: int, parts: dict[str, str]) -> None:
    """List ``parts`` (name and path, under ``root`` or elsewhere) as ``version``, in one small file."""
    row = (version, {name: path.removeprefix(f"{root}/") for name, path in parts.items()}, time.time())
    spark.createDataFrame([row], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")


def publish_next(spark: SparkSession, root: str, parts: dict[str, str]) -> None:
    """List ``parts`` as the version after the last one."""
    last = published_parts(spark, root)
    publish(spark, root, last[0] + 1 if last else 0, parts)
