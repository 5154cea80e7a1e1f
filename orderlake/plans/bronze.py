"""Bronze jobs: incremental landing of the change feeds with audit columns and marks.

``bronze_ingest`` extracts, per feed, the rows changed after the feed's stored mark, appends
them to a bronze table partitioned by the year and month of extraction, and stores the new
mark. All feeds are schema-checked before anything is written. Row counts and the new mark come
from an ``Observation`` on the write itself, so the mark is exactly the greatest change time
that was written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import ts_literal
from orderlake.operators.reconcile import landing_history, missed_late_changes as missed_rows
from orderlake.operators.reconcile import union_all
from orderlake.plans.common import JobContext
from orderlake.session import utc_now
from orderlake.sources import marks as marks_mod
from orderlake.sources.compaction import compaction_layout, estimated_row_bytes
from orderlake.sources.feeds import FEEDS, ORDER_LINES, ORDERS, Feed
from orderlake.sources.schema import REPORT_SCHEMA, SchemaValidationError, check_columns

BRONZE = "bronze"
META = "meta"
MARKS_TABLE = "load_marks"
SCHEMA_LOG = "schema_validation_log"
COMPACTED_LINES = "order_lines_compacted"
SOURCE_SYSTEM = "order_system"
SUMMARY_SCHEMA = ("table_name string, rows_extracted bigint, previous_watermark timestamp_ntz, "
                  "new_watermark timestamp_ntz, status string")


def audit_stamp(df: DataFrame, feed_name: str, run_id: str, extracted_at: datetime,
                source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Add extraction time, source table and system, run id, and extraction year and month."""
    at = ts_literal(extracted_at)
    return df.withColumns({
        "_extracted_at": at,
        "_source_table": F.lit(feed_name),
        "_source_system": F.lit(source_system),
        "_run_id": F.lit(run_id),
        "_year": F.year(at),
        "_month": F.month(at),
    })


def land_rows(ctx: JobContext, feed_name: str, rows: DataFrame, extracted_at: datetime, *metrics: Column) -> dict:
    """Append ``rows`` with their audit columns to the feed's bronze table; returns ``metrics`` of the rows
    written and their number as ``rows``. All go to the partition of the extraction's year and month."""
    obs = Observation()
    stamped = (audit_stamp(rows, feed_name, ctx.run_id, extracted_at)
               .observe(obs, F.count(F.lit(1)).alias("rows"), *metrics).drop("_year", "_month"))
    stamped.write.mode("append").parquet(ctx.lake.partition_path(
        BRONZE, feed_name, {"_year": extracted_at.year, "_month": extracted_at.month}))
    return obs.get


def stored_marks(ctx: JobContext, seed: bool = True) -> DataFrame:
    """The lake's mark history.

    On first use it is seeded from the source folder's marks (``seed``), or started empty so
    that the first load extracts everything.
    """
    if not ctx.lake.has_table(META, MARKS_TABLE):
        if seed:
            initial = ctx.table(MARKS_TABLE).select(*marks_mod.MARK_COLUMNS)
        else:
            initial = ctx.spark.createDataFrame([], marks_mod.MARKS_SCHEMA)
        ctx.lake.append(initial, META, MARKS_TABLE)
    return ctx.lake.read(META, MARKS_TABLE)


def ingest_feed(ctx: JobContext, feed: Feed, source: DataFrame, extracted_at: datetime,
                previous: datetime) -> tuple:
    """Land one feed's rows changed after ``previous`` and store its new mark.

    Returns the summary row. The mark row is appended right after the feed's rows, so a run
    that stops later resumes from it.
    """
    batch = marks_mod.extract_after(source, feed.change_column, previous)
    # A cheap look at the change column only (pruned, filter pushed down) decides whether the
    # feed is skipped; the written rows are counted again on the write itself.
    has_rows = batch.select(feed.change_column).limit(1).count() > 0
    rows, new_mark, status = 0, previous, "SKIPPED"
    if has_rows:
        metrics = land_rows(ctx, feed.name, batch, extracted_at, F.max(feed.change_column).alias("mark"))
        rows = int(metrics["rows"])
        new_mark = metrics["mark"] or previous
        status = "SUCCESS" if rows else "SKIPPED"
    mark_row = ctx.spark.createDataFrame(
        [(feed.name, new_mark, extracted_at, rows, status, utc_now())], marks_mod.MARKS_SCHEMA)
    ctx.lake.append(mark_row, META, MARKS_TABLE)
    return feed.name, rows, previous, new_mark, status


def run_ingest(ctx: JobContext, extracted_at: datetime, feeds=FEEDS,
               seed_marks: bool = True) -> DataFrame:
    """Schema-check every feed, then land each one; returns one summary row per feed."""
    sources = {feed.name: ctx.feed(feed.name) for feed in feeds}
    for feed in feeds:
        report = check_columns(feed.name, sources[feed.name], feed.required)
        if report.missing_columns:
            raise SchemaValidationError(
                f"{feed.name} lacks required columns: {', '.join(report.missing_columns)}")
    marks = marks_mod.read_marks(stored_marks(ctx, seed_marks))
    summary = [ingest_feed(ctx, feed, sources[feed.name], extracted_at,
                           marks.get(feed.name, marks_mod.DEFAULT_MARK))
               for feed in feeds]
    return ctx.spark.createDataFrame(summary, SUMMARY_SCHEMA)


def bronze_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                  run_id: str | None = None, extracted_at: datetime | None = None) -> DataFrame:
    """Land every feed's changes after its stored mark; one summary row per feed.

    Run again with the same ``lake_root``, it resumes from the stored marks and extracts
    nothing that was already landed.
    """
    ctx = JobContext.create(spark, source_dir, lake_root)
    if run_id:
        ctx.run_id = run_id
    return run_ingest(ctx, extracted_at or utc_now())


def incremental_extract_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order header rows changed strictly after the newest stored order mark (a multiset)."""
    ctx = JobContext.create(spark, source_dir)
    mark = marks_mod.read_mark(ctx.table(MARKS_TABLE), ORDERS.name)
    return marks_mod.extract_after(ctx.feed(ORDERS.name), ORDERS.change_column, mark)


def _landed_keys(ctx: JobContext, feeds, with_change: bool) -> DataFrame:
    parts = []
    for feed in feeds:
        cols = [F.lit(feed.name).alias("table_name"), F.col(feed.key).cast("bigint").alias("key_id")]
        if with_change:
            cols.append(F.col("last_modified"))
        cols.append(F.col("landed_at"))
        parts.append(ctx.feed(feed.name).select(*cols))
    return union_all(parts)


def bronze_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landings per feed and day: rows, distinct keys, first and last landing time."""
    ctx = JobContext.create(spark, source_dir)
    return landing_history(_landed_keys(ctx, FEEDS, with_change=False))


def missed_late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that landed after a load whose mark already covered them (never extracted)."""
    ctx = JobContext.create(spark, source_dir)
    feeds = [f for f in FEEDS if f.change_column == "last_modified"]
    return missed_rows(_landed_keys(ctx, feeds, with_change=True), ctx.table(MARKS_TABLE))


def schema_validation_log(spark: SparkSession, source_dir: str,
                          lake_root: str | None = None) -> DataFrame:
    """Required versus actual columns of every feed, appended to the schema validation log."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    reports = [check_columns(feed.name, ctx.feed(feed.name), feed.required).as_row()
               for feed in FEEDS]
    rows = ctx.spark.createDataFrame(reports, REPORT_SCHEMA)
    logged = rows.withColumns({"run_id": F.lit(ctx.run_id),
                               "validated_at": ts_literal(ctx.started_at)})
    ctx.lake.append(logged, META, SCHEMA_LOG)
    return (ctx.lake.read(META, SCHEMA_LOG).where(F.col("run_id") == ctx.run_id)
            .drop("run_id", "validated_at"))


def compact_bronze_files(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                         target_bytes: int | None = None) -> DataFrame:
    """Rewrite the stored order lines into few large files per landing month.

    A lake without the table first gets it from the feed; later calls only rewrite what is
    stored. The new files are the table's next state, which readers open once all of them are
    written. Returns the table as read back.
    """
    ctx = JobContext.create(spark, source_dir, lake_root)
    landed = ctx.feed(ORDER_LINES.name).withColumns(
        {"_year": F.year("landed_at"), "_month": F.month("landed_at")})
    months = ["_year", "_month"]
    if ctx.lake.current_version(BRONZE, COMPACTED_LINES) is None:
        ctx.lake.write_snapshot(landed, BRONZE, COMPACTED_LINES, partition_by=months)
    stored = ctx.lake.read_snapshot(BRONZE, COMPACTED_LINES, landed.schema)
    row_bytes = estimated_row_bytes(spark, ctx.lake.snapshot_path(BRONZE, COMPACTED_LINES), stored.count())
    kwargs = {"target_bytes": target_bytes} if target_bytes else {}
    layout = compaction_layout(spark, stored, months, row_bytes, sort_columns=[*months, "line_id"], **kwargs)
    ctx.lake.write_snapshot(layout, BRONZE, COMPACTED_LINES, partition_by=months)
    return ctx.lake.read_snapshot(BRONZE, COMPACTED_LINES, landed.schema).select(*landed.columns)
