"""Keep the clean order table current as order files land, month by month.

The stored table has a folder for each order month and holds the latest raw row of every
order seen so far. Readers parse and flag it exactly as the batch clean layer does
(``cleaning.flag_orders``). So after all files are merged, the clean rows equal the batch
``clean_orders`` over the same rows. Keeping the raw text of the latest version matters: a
corrected row that fails to parse moves its order to quarantine, and older versions must not
come back.

A merge adds the incoming orders that count to the folders of their months, and lists the stored
rows that they replace; readers leave these out. A month is written anew only once ``WORN`` of its
rows are replaced, so a file with a few corrections of earlier months costs little more than its
own rows. Of the stored orders a merge shuffles only those that the file may name again
(``operators.marks``). Merges are idempotent:
``latest(latest(A) + B) = latest(A + B)`` because the version order is total, so replaying a
file or a micro-batch after a lost executor or a restart gives the same rows. A version
counts only once it is published, so a merge that broke off leaves no trace.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanmetrics.operators.dedupe import keep_first
from spanmetrics.operators.marks import MARKED, key_marks, with_marks
from spanmetrics.plans import cleaning as cl
from spanmetrics.session import require_checkpoint_location
from spanmetrics.sources.raw import ORDER_RAW
from spanmetrics.sources.versions import new_folder, publish, published_parts

#: The part that holds orders without a readable date.
NO_MONTH = "none"
#: Share of replaced rows from which a month is written anew.
WORN = 0.1
#: The merge that stored a row. With the order id it names one stored row.
MERGE = "merge"
#: Begins the names of the parts that list replaced rows.
REPLACED = "replaced"
REPLACED_ROWS = f"order_id long, {MERGE} long, part string"


def month_name(month: str) -> F.Column:
    return F.coalesce(F.date_format(month, "yyyy-MM"), F.lit(NO_MONTH))


def write_months(rows: DataFrame, root: str, held: dict[str, str], touched: set[str]) -> dict[str, str]:
    """Write ``rows``, which have a column ``part``, and return the parts of the new version.

    They take the place of the ``touched`` parts of ``held``; a part without rows goes.
    """
    folder = f"{root}/{new_folder()}"
    rows.write.partitionBy("part").parquet(folder)
    files = rows.sparkSession.read.schema("part string").parquet(folder).inputFiles()
    written = {path.split("/")[-2].removeprefix("part=") for path in files}
    kept = {name: path for name, path in held.items() if name not in touched}
    return kept | {name: f"{folder}/part={name}" for name in written}


def read_months(spark: SparkSession, parts: dict[str, str], like: DataFrame) -> DataFrame:
    """The rows of ``parts``, or none in the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(*parts.values()) if parts else like.limit(0)


def _of_months(parts: dict[str, str], months: Collection[str] | None = None) -> dict[str, str]:
    """The parts with rows of ``months``, or of all months; each merge has its own part of a month."""
    found = {name: name.split("/")[0] for name in parts}
    return {name: parts[name] for name, month in found.items() if month != REPLACED and (months is None or month in months)}


def _raw_rows(spark: SparkSession, parts: dict[str, str]) -> DataFrame:
    """The raw rows stored in ``parts``, replaced ones too; files name their columns ``raw_<name>``."""
    stored = T.StructType([*(T.StructField(f"raw_{f.name}", f.dataType) for f in ORDER_RAW.fields), T.StructField(MERGE, T.LongType())])
    return read_months(spark, parts, spark.createDataFrame([], stored)).toDF(*ORDER_RAW.names, MERGE)


def _replaced(spark: SparkSession, parts: dict[str, str]) -> DataFrame:
    listed = {name: path for name, path in parts.items() if name.startswith(REPLACED)}
    return read_months(spark, listed, spark.createDataFrame([], REPLACED_ROWS))


def _current_rows(spark: SparkSession, parts: dict[str, str], months: Collection[str] | None = None) -> DataFrame:
    """The raw row that counts of every order in ``months``."""
    rows, gone = _raw_rows(spark, _of_months(parts, months)), _replaced(spark, parts)
    return rows.join(gone, rows.order_id.eqNullSafe(gone.order_id) & (rows[MERGE] == gone[MERGE]), "left_anti")


def _worn_months(spark: SparkSession, parts: dict[str, str]) -> set[str]:
    files = _raw_rows(spark, _of_months(parts)).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
    rows = files.select(F.regexp_extract("file", "part=([^/]*)/", 1).alias("part"), "rows", F.lit(0).alias("gone"))
    both = rows.unionByName(_replaced(spark, parts).select("part", F.lit(0).alias("rows"), F.lit(1).alias("gone")))
    counts = both.groupBy("part").agg(F.sum("gone").alias("gone"), F.sum("rows").alias("rows"))
    return {r["part"] for r in counts.where(F.col("gone") > WORN * F.col("rows")).collect()}  # one row a month


def clean_view(stored: DataFrame) -> DataFrame:
    return stored.where(F.col(cl.REASON_COL).isNull()).select(*cl.CLEAN_ORDER_COLUMNS)


def quarantine_view(stored: DataFrame) -> DataFrame:
    return stored.where(F.col(cl.REASON_COL).isNotNull()).select(
        *[F.col(f"raw_{f.name}").alias(f.name) for f in ORDER_RAW.fields], cl.REASON_COL
    )


def merge_into(spark: SparkSession, table_dir: str, incoming_raw: DataFrame, version: int | None = None) -> int:
    """Merge raw order rows into the stored table as a new version; return the version.

    ``version`` fixes the version number (a micro-batch id, so a replay
    rewrites the same version); the merge then starts from the greatest
    version below it. Without it, the next number after the current one.
    """
    require_checkpoint_location(spark)
    before, parts = published_parts(spark, table_dir, below=version) or (-1, {})
    version = before + 1 if version is None else version
    incoming = incoming_raw.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_RAW.fields])
    month = month_name(cl.order_columns()["order_month"]).alias("part")
    compared = _raw_rows(spark, _of_months(parts)).select("order_id", "order_date", "loaded_at", "order_status", MERGE)
    earlier = with_marks(compared, "order_id", key_marks(incoming, "order_id")).where(MARKED).drop(MARKED)
    met = incoming.withColumn(MERGE, F.lit(None).cast("long")).unionByName(earlier, allowMissingColumns=True)
    # Of the stored rows of an order the one merged last counts until now.
    until_now = F.max(F.struct(MERGE, month)).over(Window.partitionBy("order_id"))
    latest = keep_first(met.withColumn("until_now", until_now), ["order_id"], [*cl.latest_version_first(), F.col(MERGE).desc_nulls_last()])
    added = latest.where(F.col(MERGE).isNull()).select(
        *[F.col(name).alias(f"raw_{name}") for name in ORDER_RAW.names], F.lit(version).cast("long").alias(MERGE), "until_now", month
    )
    written = write_months(added, table_dir, {}, set())
    parts = parts | {f"{name}/{version}": path for name, path in written.items()}
    replaced = f"{table_dir}/{new_folder()}"
    read_months(spark, written, added.drop("part")).where(f"until_now.{MERGE} is not null").select(
        F.col("raw_order_id").alias("order_id"), "until_now.*"
    ).write.parquet(replaced)
    parts[f"{REPLACED}/{version}"] = replaced
    publish(spark, table_dir, version, _renewed(spark, table_dir, parts, version))
    return version


def _renewed(spark: SparkSession, table_dir: str, parts: dict[str, str], version: int) -> dict[str, str]:
    """``parts`` with worn months written anew, without their replaced rows."""
    worn = _worn_months(spark, parts)
    if not worn:
        return parts
    old, rows = _of_months(parts, worn), _current_rows(spark, parts, worn)
    month = month_name(cl.order_columns()["order_month"]).alias("part")
    renewed = write_months(rows.select(*[F.col(name).alias(f"raw_{name}") for name in ORDER_RAW.names], MERGE, month), table_dir, {}, set())
    gone = f"{table_dir}/{new_folder()}"
    _replaced(spark, parts).where(~F.col("part").isin(*worn)).write.parquet(gone)
    kept = {name: path for name, path in _of_months(parts).items() if name not in old}
    return kept | {f"{name}/{version}": path for name, path in renewed.items()} | {f"{REPLACED}/{version}": gone}


def stored_orders(spark: SparkSession, table_dir: str, months: list[str] | None = None) -> DataFrame:
    """The stored table, or of it only ``months`` (such as ``2025-03``)."""
    parts = (published_parts(spark, table_dir) or (0, {}))[1]
    return _current_rows(spark, parts, months).select(*cl.parsed_order_columns(ORDER_RAW.names))


def current_clean_orders(spark: SparkSession, table_dir: str, months: list[str] | None = None) -> DataFrame:
    return clean_view(stored_orders(spark, table_dir, months))


def merge_order_file(spark: SparkSession, table_dir: str, raw_orders: DataFrame, source_file: str) -> int:
    """Merge the rows of one source file of ``raw_orders`` into the stored table."""
    return merge_into(spark, table_dir, raw_orders.where(F.col("source_file") == source_file))


def files_in_load_order(raw_orders: DataFrame) -> list[str]:
    """Source file names ordered by their first load time (one row per file)."""
    rows = (
        raw_orders.groupBy("source_file")
        .agg(F.min("loaded_at").alias("first_loaded"))
        .orderBy("first_loaded", "source_file")
        .collect()
    )
    return [r["source_file"] for r in rows]


def read_order_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(ORDER_RAW).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def start_query(rows: DataFrame, take_batch, checkpoint_dir: str, available_now: bool = True):
    """Hand the changed rows of every micro-batch to ``take_batch``; return the query.

    With ``available_now`` the query consumes every file present and stops; otherwise it keeps
    picking up new files as they land. The checkpoint records which files were consumed.
    """
    writer = rows.writeStream.foreachBatch(take_batch).outputMode("update").option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_order_ingest(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True
):
    """Start the stream from ``landing_dir`` into the stored order table; return the query."""
    require_checkpoint_location(spark)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, table_dir, batch, version=batch_id)

    return start_query(read_order_stream(spark, landing_dir, files_per_batch), merge_batch, checkpoint_dir, available_now)
