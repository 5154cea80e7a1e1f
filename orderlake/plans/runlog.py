"""The warehouse's own log: start and end entries of its stages, and their errors."""

from __future__ import annotations

import traceback
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.runs import RUNNING
from orderlake.plans.common import JobContext

META, RUN_LOG, ERRORS = "meta", "run_log", "error_entries"
RUN_FIELDS = ("run_id string, pipeline_name string, pipeline_type string, layer string, source_table string, "
              "target_table string, status string, rows_read bigint, rows_written bigint, rows_skipped bigint, "
              "rows_failed bigint, started_at timestamp_ntz, completed_at timestamp_ntz, "
              "duration_seconds decimal(10,3), error_message string, metadata string")
ERROR_FIELDS = ("run_id string, pipeline_name string, error_type string, severity string, error_message string, "
                "stack_trace string, source_table string, target_table string, record_count bigint, "
                "is_resolved boolean, resolution_notes string, occurred_at timestamp_ntz, resolved_at timestamp_ntz")


def log_stage(ctx: JobContext, stage: str, started: datetime, status: str = RUNNING,
              finished: datetime | None = None, rows: int | None = None, message: str | None = None) -> None:
    """Append a stage's start entry, or its end entry once ``finished`` is known.

    Both carry the same ``log_id``, a hash of the run and the stage.
    """
    seconds = Decimal(str(round((finished - started).total_seconds(), 3))) if finished else None
    entry = (ctx.run_id, stage, "stage", stage.split("_")[-1], None, None, status, None, rows, None, None,
             started, finished, seconds, message, None)
    rows_df = ctx.spark.createDataFrame([entry], RUN_FIELDS)
    ctx.lake.append(rows_df.select(F.xxhash64("run_id", "pipeline_name").alias("log_id"), "*"), META, RUN_LOG)


def log_error(ctx: JobContext, stage: str, error: Exception, at: datetime) -> None:
    trace = "".join(traceback.format_exception(error))
    entry = (ctx.run_id, stage, type(error).__name__, "CRITICAL", str(error), trace, None, None, None, False, None,
             at, None)
    rows = ctx.spark.createDataFrame([entry], ERROR_FIELDS)
    ctx.lake.append(rows.select(F.xxhash64("run_id", "pipeline_name").alias("error_id"), "*"), META, ERRORS)


def read_log(ctx: JobContext, table: str) -> DataFrame:
    """The lake's own log table, or the source folder's where the lake has none."""
    return ctx.lake.read(META, table) if ctx.lake.has_table(META, table) else ctx.table(table)
