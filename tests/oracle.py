"""Comparing a Spark result with the expected result stated in DuckDB SQL over the same source tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb

SOURCE_TABLES = [
    "crm_customers", "catalog_products", "store_sites", "order_headers", "order_lines", "run_log",
    "error_entries", "metric_points", "quality_rules", "quality_log", "load_marks",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, Decimal, float)):
        return float(value)
    if isinstance(value, (datetime, date, str)):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return str(value)


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6f}") for v in row)


def _close(a, b, rel_tol=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_rows: list, spark_columns: list[str], ref_columns: list[str], ref_rows: list,
            keep_order: bool = False) -> list[str]:
    """Differences between two results as a multiset of rows (or a sequence with keep_order)."""
    problems = []
    if list(spark_columns) != list(ref_columns):
        problems.append(f"columns differ: {spark_columns} vs {ref_columns}")
        return problems
    left = [tuple(_norm(v) for v in row) for row in spark_rows]
    right = [tuple(_norm(v) for v in row) for row in ref_rows]
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    if not keep_order:
        left.sort(key=_key)
        right.sort(key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if not _close(a, b):
            problems.append(f"row {i} differs:\n  spark {a}\n  duck  {b}")
            if len(problems) > 5:
                break
    return problems
