"""The warehouse run: ingest, silver, quality, gold, quality again, in order.

Each stage reads what the previous one stored in the lake. A stage that raises marks the run
failed and the later stages are skipped (not attempted). Failed quality rules are recorded in
the quality log; they stop the run only when ``stop_on_critical`` is set.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cohorts, kpis, rfm, star
from orderlake.operators.cleanse import (CUSTOMER_COLUMNS, ORDER_COLUMNS, ORDER_LINE_COLUMNS,
                                         PRODUCT_COLUMNS, STORE_COLUMNS, clean_customer_rows,
                                         clean_order_line_rows, clean_order_rows,
                                         clean_product_rows, clean_store_rows, newest_versions,
                                         valid_rows)
from orderlake.operators.merge import scd2_merge
from orderlake.plans.bronze import BRONZE, META, run_ingest
from orderlake.plans.common import REPORT_AS_OF, JobContext, store_upsert
from orderlake.plans.customers import HISTORY_TABLE, TRACKED
from orderlake.plans.gold import date_dimension
from orderlake.plans.quality import run_suite
from orderlake.plans.runlog import log_error, log_stage
from orderlake.session import utc_now
from orderlake.sources.feeds import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, STORES

SILVER, GOLD = "silver", "gold"
MERGED_TABLE = "merged_runs"  # which runs' landed rows silver holds, by feed
STAGE_SCHEMA = ("stage string, status string, rows bigint, message string, "
                "started_at timestamp_ntz, finished_at timestamp_ntz")


def unmerged_rows(ctx: JobContext, feed) -> tuple[DataFrame, list[str]] | None:
    """The bronze rows that silver has not merged yet, and the runs that landed them.

    Runs count as merged once silver has stored them, so what an earlier run landed before it
    failed is merged by the next one. ``None`` if there is nothing to merge.
    """
    if not ctx.lake.has_table(BRONZE, feed.name):
        return None
    bronze = ctx.lake.read(BRONZE, feed.name)
    runs = {r[0] for r in bronze.select("_run_id").distinct().collect()}  # one value per run
    if ctx.lake.has_table(META, MERGED_TABLE):
        merged = ctx.lake.read(META, MERGED_TABLE).where(F.col("table_name") == feed.name)
        runs -= {r[0] for r in merged.select("run_id").collect()}
    if not runs:
        return None
    landed = bronze.where(F.col("_run_id").isin(*runs))
    return landed.drop(*[c for c in bronze.columns if c.startswith("_")]), sorted(runs)


def _mark_merged(ctx: JobContext, feed, runs: list[str]) -> None:
    rows = ctx.spark.createDataFrame([(feed.name, run) for run in runs], "table_name string, run_id string")
    ctx.lake.append(rows, META, MERGED_TABLE)


def silver_stage(ctx: JobContext) -> int:
    """Merge the landed rows that silver lacks into the silver tables.

    The merge keeps the newest version per key whether stored or incoming, so feeding only the
    new batch gives the same state as re-reading all of bronze, at the cost of the batch. Merging
    a batch again changes nothing, so a run that stops before marking it can be repeated.
    """
    written = 0
    plans = [
        (PRODUCTS, clean_product_rows, PRODUCT_COLUMNS),
        (STORES, clean_store_rows, STORE_COLUMNS),
        (ORDERS, clean_order_rows, ORDER_COLUMNS),
        (ORDER_LINES, clean_order_line_rows, ORDER_LINE_COLUMNS),
    ]
    for feed, clean, columns in plans:
        found = unmerged_rows(ctx, feed)
        if found is None:
            continue
        landed, runs = found
        rows = (clean(newest_versions(landed, feed)).select(*columns, "landed_at")
                .withColumns(ctx.silver_stamp()))
        stored = store_upsert(ctx, SILVER, feed.silver_table, rows, [feed.key],
                              version_order=list(feed.version_order), small_batch=True)
        written += stored.count()
        _mark_merged(ctx, feed, runs)
    found = unmerged_rows(ctx, CUSTOMERS)
    if found is not None:
        landed, runs = found
        batch = clean_customer_rows(newest_versions(landed, CUSTOMERS), ctx.as_of)
        history = ctx.lake.read_snapshot(SILVER, HISTORY_TABLE)
        merged = scd2_merge(history, batch.select(*CUSTOMER_COLUMNS), "customer_id", TRACKED,
                            F.lit(ctx.started_at).cast("timestamp_ntz"),
                            stamp=ctx.silver_stamp(), version_column="last_modified",
                            small_batch=history is not None)
        written += ctx.lake.write_snapshot(merged, SILVER, HISTORY_TABLE)
        _mark_merged(ctx, CUSTOMERS, runs)
    return written


def stored_silver(ctx: JobContext) -> dict[str, DataFrame]:
    """Current rows of the stored silver tables, by silver table name."""
    tables = {}
    for feed in (PRODUCTS, STORES, ORDERS, ORDER_LINES):
        snapshot = ctx.lake.read_snapshot(SILVER, feed.silver_table)
        if snapshot is not None:
            tables[feed.silver_table] = valid_rows(snapshot, feed)
    customers = ctx.lake.read_snapshot(SILVER, HISTORY_TABLE)
    if customers is not None:
        tables["silver_customers"] = customers.where(F.col("is_current"))
    return tables


def gold_stage(ctx: JobContext) -> int:
    """Rebuild every gold table from the stored silver tables."""
    silver = stored_silver(ctx)
    needed = {"silver_customers", "silver_products", "silver_stores", "silver_sales_orders",
              "silver_order_lines"}
    if not needed <= set(silver):
        raise RuntimeError(f"silver tables missing: {sorted(needed - set(silver))}")
    orders, lines = silver["silver_sales_orders"], silver["silver_order_lines"]
    customers, products = silver["silver_customers"], silver["silver_products"]
    fact = (star.fact_sales(lines, orders, customers, products)
            .hint("rebalance", "order_year", "order_month"))
    written = ctx.lake.write_snapshot(fact, GOLD, "fact_sales",
                                      partition_by=["order_year", "order_month"])
    stored_fact = ctx.lake.read_snapshot(GOLD, "fact_sales", fact.schema)
    booked = kpis.with_status(orders, kpis.BOOKED)
    stamp = ctx.gold_stamp()
    tables = {
        "dim_date": date_dimension(ctx, orders),
        "dim_customer": star.dim_customer(customers).withColumns(stamp),
        "dim_product": star.dim_product(products),
        "dim_store": star.dim_store(silver["silver_stores"]),
        "agg_monthly_kpis": kpis.monthly_kpis(orders, kpis.baskets_from_fact(stored_fact))
        .withColumns(stamp),
        "cohort_analysis": cohorts.cohort_retention(booked).withColumns(stamp),
        "customer_segments": rfm.rfm_segments(rfm.rfm_metrics(orders, ctx.as_of))
        .withColumns(stamp),
    }
    return written + sum(ctx.lake.write_snapshot(df, GOLD, name) for name, df in tables.items())


def quality_stage(ctx: JobContext, layer: str, stop_on_critical: bool) -> int:
    results = run_suite(ctx, stored_silver(ctx), layer=layer, raise_on_critical=stop_on_critical)
    return results.count()


def warehouse_run(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                  as_of: datetime = REPORT_AS_OF, stop_on_critical: bool = False,
                  seed_marks: bool = False) -> DataFrame:
    """Run every layer in order; one row per stage with status, rows and timing.

    A lake without marks starts with a full load and keeps its own marks from then on, so later
    runs are incremental. ``seed_marks`` instead starts from the source folder's stored marks,
    for a lake that already holds the earlier history. Start, end and errors of every stage are
    appended to the lake's log, which the run and error reports read when given the lake.
    """
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)

    def bronze_stage() -> int:
        summary = run_ingest(ctx, ctx.started_at, seed_marks=seed_marks)
        return summary.agg(F.sum("rows_extracted")).first()[0]

    stages: list[tuple[str, Callable[[], int]]] = [
        ("bronze", bronze_stage),
        ("silver", lambda: silver_stage(ctx)),
        ("quality_silver", lambda: quality_stage(ctx, "silver", stop_on_critical)),
        ("gold", lambda: gold_stage(ctx)),
        ("quality_gold", lambda: quality_stage(ctx, "gold", stop_on_critical)),
    ]
    report, failed = [], False
    for name, stage in stages:
        started = utc_now()
        if failed:
            report.append((name, "SKIPPED", None, "an earlier stage failed", started, started))
            continue
        log_stage(ctx, name, started)
        rows, message, status = None, None, "SUCCESS"
        try:
            rows = int(stage() or 0)
        except Exception as exc:  # the run records the failure and skips later stages
            failed, status, message = True, "FAILED", f"{type(exc).__name__}: {exc}"
            log_error(ctx, name, exc, utc_now())
        finished = utc_now()
        log_stage(ctx, name, started, status, finished, rows, message)
        report.append((name, status, rows, message, started, finished))
    return spark.createDataFrame(report, STAGE_SCHEMA)
