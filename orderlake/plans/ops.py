"""Operational reports for the monitoring panels and the dashboard.

The run reports read the run ledger (start and end entries folded into one row per run);
quality reports read the quality result log; ``now`` defaults to the report instant.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import kpis, runs
from orderlake.operators.frames import attach_one_row
from orderlake.operators.outages import outages
from orderlake.plans.common import REPORT_AS_OF, JobContext, materialized
from orderlake.plans.gold import GoldFrames, stored_or_built
from orderlake.plans.runlog import ERRORS, RUN_LOG, read_log


def _ledger(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    return runs.run_ledger(read_log(JobContext.create(spark, source_dir, lake_root), RUN_LOG))


def run_ledger(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """One row per pipeline run with final status, counters and duration."""
    return _ledger(spark, source_dir, lake_root).select(*runs.LEDGER_COLUMNS)


def recent_executions(spark: SparkSession, source_dir: str, limit: int = 50) -> DataFrame:
    """The most recently started runs."""
    return runs.recent_executions(_ledger(spark, source_dir), limit)


def run_status_counts(spark: SparkSession, source_dir: str,
                      now: datetime = REPORT_AS_OF) -> DataFrame:
    """Runs per final status over the last seven days."""
    return runs.run_status_counts(_ledger(spark, source_dir), now)


def runs_last_day(spark: SparkSession, source_dir: str, now: datetime = REPORT_AS_OF) -> DataFrame:
    """Runs started in the last 24 hours."""
    return runs.runs_last_day(_ledger(spark, source_dir), now)


def run_success_rate(spark: SparkSession, source_dir: str,
                     now: datetime = REPORT_AS_OF) -> DataFrame:
    """Percent of the last day's runs that succeeded."""
    return runs.run_success_rate(_ledger(spark, source_dir), now)


def rows_processed(spark: SparkSession, source_dir: str, now: datetime = REPORT_AS_OF) -> DataFrame:
    """Rows written by the last day's successful runs."""
    return runs.rows_processed(_ledger(spark, source_dir), now)


def run_duration_series(spark: SparkSession, source_dir: str,
                        now: datetime = REPORT_AS_OF) -> DataFrame:
    """Durations of the last week's successful runs."""
    return runs.run_duration_series(_ledger(spark, source_dir), now)


def sla_breaches(spark: SparkSession, source_dir: str, now: datetime = REPORT_AS_OF,
                 lake_root: str | None = None) -> DataFrame:
    """Runs over the six-hour service level, finished or still running."""
    return runs.sla_breaches(_ledger(spark, source_dir, lake_root), now)


def recent_errors(spark: SparkSession, source_dir: str, limit: int = 50,
                  lake_root: str | None = None) -> DataFrame:
    """The newest logged errors with short messages."""
    return runs.recent_errors(read_log(JobContext.create(spark, source_dir, lake_root), ERRORS), limit)


def pipeline_outages(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each stretch of failed runs of a pipeline, when it recovered and which errors were logged."""
    errors = read_log(JobContext.create(spark, source_dir, lake_root), ERRORS)
    return outages(materialized(_ledger(spark, source_dir, lake_root)), errors)


def row_metric_series(spark: SparkSession, source_dir: str,
                      now: datetime = REPORT_AS_OF) -> DataFrame:
    """Row-count metrics of the last seven days."""
    return runs.row_metric_series(JobContext.create(spark, source_dir).table("metric_points"), now)


def dq_latest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict counts and pass percent of the newest quality run in the log."""
    return runs.dq_latest_summary(JobContext.create(spark, source_dir).table("quality_log"))


def dq_pass_rate(spark: SparkSession, source_dir: str, now: datetime = REPORT_AS_OF) -> DataFrame:
    """Share of quality checks that passed in the last 24 hours."""
    return runs.dq_pass_rate(JobContext.create(spark, source_dir).table("quality_log"), now)


def dq_recent_results(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """The newest quality results."""
    return runs.dq_recent_results(JobContext.create(spark, source_dir).table("quality_log"), limit)


def dq_rule_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quality rule for the rules page."""
    return runs.dq_rule_catalog(JobContext.create(spark, source_dir).table("quality_rules"))


def watermark_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current high-water mark and last load of every tracked table."""
    return runs.watermark_status(JobContext.create(spark, source_dir).table("load_marks"))


def dashboard_overview(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                       now: datetime = REPORT_AS_OF) -> DataFrame:
    """Exactly one row: latest month's KPIs, last week's runs, latest quality pass percent.

    Each part is a one-row global aggregate (NULL when its source is empty), attached to the
    others as single rows.
    """
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=now)
    headline = kpis.headline_kpis(stored_or_built(ctx, "agg_monthly_kpis", GoldFrames.monthly_order_metrics))
    month = headline.agg(*[F.first(c).alias(c) for c in headline.columns])
    ledger = runs.run_ledger(ctx.table("run_log"))
    week = F.col("started_at") >= F.lit(now).cast("timestamp_ntz") - F.expr("INTERVAL 7 DAYS")
    run_counts = ledger.agg(F.count_if(week).alias("runs_7d"),
                            F.count_if(week & (F.col("status") == "FAILED")).alias("failed_runs_7d"))
    quality = runs.dq_latest_summary(ctx.table("quality_log")).agg(
        F.max("pass_pct").alias("dq_pass_pct"))
    return (attach_one_row(attach_one_row(month, run_counts), quality)
            .select("year_month", "total_revenue", "total_orders", "unique_customers",
                    "avg_order_value", "runs_7d", "failed_runs_7d", "dq_pass_pct"))
