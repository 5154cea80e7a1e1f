"""Structured Streaming over landed feed files.

* ``stream_ingest_orders``  - append landed order rows to bronze exactly once (file sink plus
  checkpoint: a restart neither loses nor repeats a micro-batch).
* ``stream_upsert_orders``  - merge the micro-batches into the silver order table; the newest
  version per order wins, so the final table equals a batch rebuild whatever the batch
  boundaries, and a replayed batch changes nothing.
* ``stream_scd2_customers`` - apply the micro-batches to the type 2 customer table: every change
  row counts at its own change time, late ones too, so batch boundaries never show in the result.

All three run with ``trigger(availableNow=True)``: process everything available, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleanse import (CUSTOMER_COLUMNS, ORDER_COLUMNS, clean_customer_rows,
                                         clean_order_rows, newest_versions)
from orderlake.operators.dedup import latest_per_key
from orderlake.operators.merge import SCD2_COLUMNS, scd2_from_history
from orderlake.plans.common import JobContext
from orderlake.plans.customers import TRACKED
from orderlake.plans.parts import ChangeParts
from orderlake.sources.feeds import CUSTOMERS, FEEDS, ORDERS, table_path

BRONZE = "bronze"
SILVER = "silver"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """``path`` as a file stream source accepts it.

    A folder is used as is. A single file becomes an exact-name glob of its parent folder,
    because the file stream source lists folders (new files in it are picked up as they land).
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """A streaming read of the Parquet files at ``path`` with the schema of what is there."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def stream_checkpoint(ctx: JobContext, name: str) -> str:
    return f"{ctx.lake.root}/_checkpoints/{name}"


def run_available(query_builder) -> None:
    """Start a streaming query, wait for it to drain the available input, surface failures."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def ingest_stream(ctx: JobContext, stream: DataFrame, feed_name: str) -> str:
    """Append a landed-row stream to bronze, partitioned by extraction year and month."""
    extracted = F.current_timestamp().cast("timestamp_ntz")
    out = stream.withColumns({"_source_table": F.lit(feed_name), "_extracted_at": extracted})
    out = out.withColumns({"_year": F.year("_extracted_at"), "_month": F.month("_extracted_at")})
    target = ctx.lake.path(BRONZE, feed_name + "_stream")
    run_available(out.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", stream_checkpoint(ctx, "ingest_" + feed_name))
                  .option("path", target).partitionBy("_year", "_month"))
    return target


def stream_ingest_orders(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed order rows into bronze exactly once; returns the bronze table."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    stream = read_feed_stream(spark, table_path(source_dir, ORDERS.name), max_files_per_trigger)
    target = ingest_stream(ctx, stream, ORDERS.name)
    # Reading a file-sink folder goes through its commit log, so only committed batches count.
    columns = stream.columns + ["_source_table", "_extracted_at"]
    return spark.read.parquet(target).select(*columns)


def stream_ingest_feeds(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every change feed into its bronze table exactly once; one row per feed.

    Each feed runs as its own checkpointed query, so a restart resumes every feed after its
    last committed micro-batch. The summary counts the rows each bronze table holds and how
    many distinct keys they carry.
    """
    ctx = JobContext.create(spark, source_dir, lake_root)
    parts = []
    for feed in FEEDS:
        stream = read_feed_stream(spark, table_path(source_dir, feed.name), max_files_per_trigger)
        target = ingest_stream(ctx, stream, feed.name)
        parts.append(spark.read.parquet(target).agg(
            F.lit(feed.name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_landed"),
            F.count_distinct(feed.key).alias("distinct_keys")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stream_upsert_orders(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge landed order rows into silver as they stream in; returns the silver orders.

    Each micro-batch adds its rows as a change part. Once the available input is drained, all parts are
    folded into the stored table together, so it is written once per run.
    """
    ctx = JobContext.create(spark, source_dir, lake_root)
    parts = ChangeParts(ctx, SILVER, ORDERS.silver_table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_order_rows(newest_versions(batch, ORDERS))
        parts.add(batch_id, cleaned.select(*ORDER_COLUMNS, "landed_at").withColumns(ctx.silver_stamp()), ORDERS.key)

    stream = read_feed_stream(spark, table_path(source_dir, ORDERS.name), max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply)
                  .option("checkpointLocation", stream_checkpoint(ctx, "upsert_orders")))
    parts.fold(parts.read([ORDERS.key], ORDERS.version_order), parts.pending())
    stored = ctx.lake.read_snapshot(SILVER, ORDERS.silver_table)
    if stored is None:
        return spark.createDataFrame([], clean_order_rows(stream).select(*ORDER_COLUMNS).schema)
    return stored.select(*ORDER_COLUMNS)


def customer_history(ctx: JobContext, parts: ChangeParts, pending: list[str]) -> DataFrame | None:
    """The stored history with that of every customer in the ``pending`` parts built anew from all
    change rows, each at its own change time."""
    batch = parts.rows(pending)
    stored = ctx.lake.read_snapshot(SILVER, CUSTOMERS.silver_table)
    if batch is None:
        return stored
    touched = batch.select(CUSTOMERS.key).distinct()
    changes = parts.rows().join(touched, CUSTOMERS.key, "left_semi")
    # One row per change time: of rows that share it, the one that landed last.
    changes = latest_per_key(changes, [CUSTOMERS.key, "last_modified"], ["landed_at"])
    history = scd2_from_history(clean_customer_rows(changes, ctx.as_of).select(*CUSTOMER_COLUMNS),
                                CUSTOMERS.key, TRACKED, "last_modified", stamp=ctx.silver_stamp())
    return history if stored is None else history.unionByName(stored.join(touched, CUSTOMERS.key, "left_anti"))


def stream_scd2_customers(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply landed customer rows to the type 2 customer table as they stream in.

    The change rows are kept as parts next to the table, one per micro-batch. Once the available input
    is drained, the history of all customers in new parts is built anew, at each row's own change time.
    So a late row takes its place in the past, and a replayed one changes nothing. Rows without a
    customer id have no history.
    """
    ctx = JobContext.create(spark, source_dir, lake_root)
    parts = ChangeParts(ctx, SILVER, CUSTOMERS.silver_table)
    stream = read_feed_stream(spark, table_path(source_dir, CUSTOMERS.name), max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda batch, batch_id: parts.add(batch_id, batch, CUSTOMERS.key))
                  .option("checkpointLocation", stream_checkpoint(ctx, "scd2_customers")))
    pending = parts.pending()
    parts.fold(customer_history(ctx, parts, pending), pending)
    stored = ctx.lake.read_snapshot(SILVER, CUSTOMERS.silver_table)
    if stored is None:
        stored = scd2_from_history(clean_customer_rows(ctx.feed(CUSTOMERS.name).where("false"), ctx.as_of)
                                   .select(*CUSTOMER_COLUMNS), CUSTOMERS.key, TRACKED, "last_modified")
    return stored.select(*CUSTOMER_COLUMNS, *SCD2_COLUMNS)
