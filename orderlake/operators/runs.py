"""Reports over the warehouse's own logs: runs, errors, metrics, quality results and marks.

Every time window is relative to a ``now`` argument, never the clock. Windows that must
produce exactly one row (counts, rates) are global aggregates with conditional counts, so an
empty window gives 0 or NULL instead of no row.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import left_chars, percent, ts_literal, whole_seconds_between
from orderlake.operators.dedup import latest_per_key
from orderlake.operators.frames import attach_one_row

RUN_HEADER = ["run_id", "pipeline_name", "layer", "source_table", "target_table", "started_at"]
RUN_OUTCOME = ["status", "completed_at", "duration_seconds", "rows_read", "rows_written",
               "rows_failed", "error_message"]
LEDGER_COLUMNS = ["log_id", "run_id", "pipeline_name", "layer", "source_table", "target_table",
                  "status", "started_at", "completed_at", "duration_seconds", "rows_read",
                  "rows_written", "rows_failed", "error_message"]
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"


def run_ledger(run_log: DataFrame) -> DataFrame:
    """One row per run (``log_id``) folded from its start entry and at most one end entry.

    Header columns come from the start entry (from the end entry when the start is missing);
    outcome columns from the end entry, or status ``RUNNING`` with NULL outcome when the run has
    not ended. Exact repeats of an entry collapse. One aggregation, partially aggregated on the
    map side.
    """
    is_end = F.col("status") != F.lit(RUNNING)
    folded = run_log.groupBy("log_id").agg(
        F.max_by(F.struct(*RUN_HEADER), F.when(is_end, 0).otherwise(1)).alias("h"),
        F.max(F.when(is_end, F.struct(*RUN_OUTCOME))).alias("o"))
    return folded.select(
        "log_id", *[F.col(f"h.{c}").alias(c) for c in RUN_HEADER[:5]],
        F.coalesce(F.col("o.status"), F.lit(RUNNING)).alias("status"),
        F.col("h.started_at").alias("started_at"),
        *[F.col(f"o.{c}").alias(c) for c in RUN_OUTCOME[1:]])


def _since(now: datetime, days: float = 0, hours: float = 0):
    return ts_literal(now - timedelta(days=days, hours=hours))


def recent_executions(ledger: DataFrame, limit: int = 50) -> DataFrame:
    """The most recently started runs, newest first (ties by ``log_id``)."""
    return (ledger.orderBy(F.col("started_at").desc(), F.col("log_id").desc()).limit(limit)
            .select("log_id", "run_id", "pipeline_name", "status", "started_at", "completed_at",
                    F.round("duration_seconds", 1).cast("double").alias("duration_seconds"),
                    "rows_written"))


def run_status_counts(ledger: DataFrame, now: datetime, days: int = 7) -> DataFrame:
    """Runs per final status started at or after ``now - days``."""
    return (ledger.where(F.col("started_at") >= _since(now, days=days))
            .groupBy("status").agg(F.count(F.lit(1)).alias("runs")))


def _last_day(now: datetime, hours: int = 24):
    return F.col("started_at") > _since(now, hours=hours)


def runs_last_day(ledger: DataFrame, now: datetime, hours: int = 24) -> DataFrame:
    """One row: runs started strictly after ``now - hours``."""
    return ledger.agg(F.count_if(_last_day(now, hours)).alias("runs"))


def run_success_rate(ledger: DataFrame, now: datetime, hours: int = 24) -> DataFrame:
    """One row: runs in the window and the percent that succeeded (NULL without runs)."""
    window = _last_day(now, hours)
    return (ledger.agg(F.count_if(window).alias("runs"),
                       F.count_if(window & (F.col("status") == SUCCESS)).alias("_ok"))
            .select("runs", percent("_ok", "runs", 1).alias("success_pct")))


def rows_processed(ledger: DataFrame, now: datetime, hours: int = 24) -> DataFrame:
    """One row: rows written by successful runs in the window (0 when none)."""
    ok = _last_day(now, hours) & (F.col("status") == SUCCESS)
    return ledger.agg(F.coalesce(F.sum(F.when(ok, F.col("rows_written"))), F.lit(0))
                      .cast("bigint").alias("rows_written"))


def run_duration_series(ledger: DataFrame, now: datetime, days: int = 7) -> DataFrame:
    """Successful runs started at or after ``now - days`` with their durations."""
    return (ledger.where((F.col("status") == SUCCESS)
                         & (F.col("started_at") >= _since(now, days=days)))
            .select("log_id", "started_at", "pipeline_name", "duration_seconds"))


def sla_breaches(ledger: DataFrame, now: datetime, limit: timedelta = timedelta(hours=6)) -> DataFrame:
    """Runs whose elapsed time (to completion, or to ``now`` while running) exceeds ``limit``."""
    end = F.coalesce(F.col("completed_at"), ts_literal(now))
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), end)
    limit_micros = int(limit.total_seconds() * 1_000_000)
    return (ledger.where(micros > F.lit(limit_micros))
            .select("log_id", "run_id", "pipeline_name", "status", "started_at", "completed_at",
                    whole_seconds_between(F.col("started_at"), end).alias("elapsed_seconds")))


def recent_errors(errors: DataFrame, limit: int = 50, message_chars: int = 100,
                  now: datetime | None = None, days: int | None = None) -> DataFrame:
    """Newest logged errors (undated last) with the message cut to ``message_chars``.

    With ``now`` and ``days``, only errors that occurred at or after ``now - days`` are listed.
    """
    if now is not None and days is not None:
        errors = errors.where(F.col("occurred_at") >= _since(now, days=days))
    return (errors.orderBy(F.col("occurred_at").desc_nulls_last(), F.col("error_id").desc())
            .limit(limit)
            .select("error_id", "occurred_at", "run_id", "pipeline_name", "error_type", "severity",
                    left_chars("error_message", message_chars).alias("message_head"),
                    "is_resolved"))


def row_metric_series(metrics: DataFrame, now: datetime, days: int = 7,
                      name_part: str = "rows") -> DataFrame:
    """Metrics whose name contains ``name_part`` recorded at or after ``now - days``."""
    return (metrics.where(F.col("metric_name").contains(name_part)
                          & (F.col("recorded_at") >= _since(now, days=days)))
            .select("metric_id", "recorded_at", "pipeline_name", "metric_name", "metric_value",
                    "metric_unit"))


# Quality log --------------------------------------------------------------------------------

def dq_latest_summary(quality_log: DataFrame) -> DataFrame:
    """Verdict counts of the newest quality run, its size and pass percent (1 place)."""
    newest = quality_log.agg(F.max("run_at").alias("_newest"))
    latest = quality_log.join(F.broadcast(newest), F.col("run_at") == F.col("_newest"), "left_semi")
    totals = latest.agg(F.count(F.lit(1)).alias("total_checks"),
                        F.count_if(F.col("status") == "PASS").alias("_passed"))
    return (latest.groupBy("status").agg(F.count(F.lit(1)).alias("checks"))
            .transform(lambda df: attach_one_row(df, totals))
            .select("status", "checks", "total_checks",
                    F.coalesce(percent("_passed", "total_checks", 1), F.lit(0.0))
                    .alias("pass_pct")))


def dq_pass_rate(quality_log: DataFrame, now: datetime, hours: int = 24) -> DataFrame:
    """One row: checks in ``(now - hours, now]`` and the percent that passed."""
    window = (F.col("run_at") > _since(now, hours=hours)) & (F.col("run_at") <= ts_literal(now))
    return (quality_log.agg(F.count_if(window).alias("checks"),
                            F.count_if(window & (F.col("status") == "PASS")).alias("_ok"))
            .select("checks", percent("_ok", "checks", 1).alias("pass_pct")))


def dq_recent_results(quality_log: DataFrame, limit: int = 100) -> DataFrame:
    """Newest quality results with the pass rate rounded to 2 places."""
    return (quality_log.orderBy(F.col("run_at").desc(), F.col("log_id").desc()).limit(limit)
            .select("log_id", "run_at", "rule_id", "target_table", "target_column", "rule_type",
                    "status", "severity",
                    F.round("pass_rate_pct", 2).cast("double").alias("pass_rate_pct"),
                    "total_records", "failed_records"))


def dq_rule_catalog(rules: DataFrame) -> DataFrame:
    """Every rule, active or not, as stored."""
    return rules.select("rule_id", "rule_name", "target_table", "target_column", "rule_type",
                        "rule_params", "threshold_pct", "severity", "is_active")


def watermark_status(marks: DataFrame) -> DataFrame:
    """Per table, the newest stored mark (by update time, then by mark)."""
    return (latest_per_key(marks, ["table_name"], ["updated_at", "last_watermark"])
            .select("table_name", "last_watermark", "last_run_at", "rows_extracted", "status",
                    "updated_at"))
