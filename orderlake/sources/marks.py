"""High-water marks for incremental extraction.

A mark is one timestamp per source table: the greatest change time already extracted. Marks are
stored as an append-only history (one row per load); the current mark of a table is its row
with the greatest ``updated_at`` (ties: greatest mark), and a table without a row starts at
``DEFAULT_MARK``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import ts_literal
from orderlake.operators.dedup import latest_per_key

DEFAULT_MARK = datetime(1900, 1, 1)
MARK_COLUMNS = ["table_name", "last_watermark", "last_run_at", "rows_extracted", "status",
                "updated_at"]
MARKS_SCHEMA = ("table_name string, last_watermark timestamp_ntz, last_run_at timestamp_ntz, "
                "rows_extracted bigint, status string, updated_at timestamp_ntz")


def current_marks(marks: DataFrame) -> DataFrame:
    """One row per table: its newest stored mark."""
    return latest_per_key(marks, ["table_name"], ["updated_at", "last_watermark"])


def read_mark(marks: DataFrame, table_name: str) -> datetime:
    """The current mark of one table as a driver value (marks are a tiny table).

    Reading it as a literal lets the extract filter reach the Parquet scan as a pushed filter,
    so row groups entirely at or before the mark are skipped.
    """
    row = (current_marks(marks.where(F.col("table_name") == table_name))
           .select("last_watermark").first())
    if row is None or row[0] is None:
        return DEFAULT_MARK
    return row[0]


def read_marks(marks: DataFrame) -> dict[str, datetime]:
    """The current mark of every table, as driver values (one row per table)."""
    rows = current_marks(marks).select("table_name", "last_watermark").collect()
    return {r.table_name: r.last_watermark for r in rows if r.last_watermark is not None}


def extract_after(feed: DataFrame, change_column: str, mark: datetime) -> DataFrame:
    """Rows whose change time is strictly after the mark; duplicates are kept."""
    return feed.where(F.col(change_column) > ts_literal(mark))
