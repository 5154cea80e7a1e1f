"""Required-column checks on a table's schema (no data is read)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SchemaReport:
    table_name: str
    expected_columns: list[str]
    actual_columns: list[str]
    missing_columns: list[str]
    extra_columns: list[str]

    @property
    def status(self) -> str:
        return "PASS" if not self.missing_columns else "FAIL"

    def as_row(self) -> tuple:
        return (self.table_name, self.expected_columns, self.actual_columns, self.missing_columns,
                self.extra_columns, self.status)


REPORT_SCHEMA = ("table_name string, expected_columns array<string>, actual_columns array<string>, "
                 "missing_columns array<string>, extra_columns array<string>, status string")


class SchemaValidationError(ValueError):
    """A table lacks columns that ingestion requires."""


def check_columns(table_name: str, df: DataFrame, required: Sequence[str]) -> SchemaReport:
    """Compare names exactly (case included); extra columns are allowed."""
    actual = list(df.columns)
    present = set(actual)
    needed = set(required)
    return SchemaReport(table_name, list(required), actual,
                        [c for c in required if c not in present],
                        [c for c in actual if c not in needed])


def require_columns(table_name: str, df: DataFrame, required: Sequence[str]) -> SchemaReport:
    """Raise ``SchemaValidationError`` when a required column is missing."""
    report = check_columns(table_name, df, required)
    if report.missing_columns:
        raise SchemaValidationError(
            f"{table_name} lacks required columns: {', '.join(report.missing_columns)}")
    return report
