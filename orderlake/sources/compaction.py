"""Rewriting a partitioned table into few large files.

Each output partition (for example one month) gets ``ceil(partition bytes / target bytes)``
files, at least one. Rows are routed to a file by a hash of the row, so a month far larger than
the target is spread over several tasks instead of one, and a small month is written by a
single task as a single file. Row content is never changed: no row is added, dropped or
de-duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 1 << 30


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def compaction_layout(spark: SparkSession, df: DataFrame, partition_columns: Sequence[str],
                      bytes_per_row: float, target_bytes: int = TARGET_FILE_BYTES,
                      sort_columns: Sequence[str] = ()) -> DataFrame:
    """``df`` repartitioned so that each partition value is written as few target-size files.

    The per-partition row counts are one small aggregate (one row per partition value, e.g.
    one per month); the file count of each partition value is broadcast back to the rows.
    """
    counts = df.groupBy(*partition_columns).agg(F.count(F.lit(1)).alias("_rows")).collect()
    layout = [tuple(row[c] for c in partition_columns)
              + (files_needed(row["_rows"], bytes_per_row, target_bytes),) for row in counts]
    schema = ", ".join(f"`{c}` {dict(df.dtypes)[c]}" for c in partition_columns) + ", _files int"
    files = spark.createDataFrame(layout, schema)
    routed = (df.join(F.broadcast(files), list(partition_columns), "left")
              .withColumn("_file", F.pmod(F.xxhash64(*df.columns), F.col("_files")))
              .drop("_files"))
    total_files = max(1, sum(entry[-1] for entry in layout))
    laid_out = routed.repartition(total_files, *[F.col(c) for c in partition_columns],
                                  F.col("_file"))
    if sort_columns:
        laid_out = laid_out.sortWithinPartitions(*sort_columns)
    return laid_out.drop("_file").select(*df.columns)


def estimated_row_bytes(spark: SparkSession, path: str, rows: int) -> float:
    """Average stored bytes per row of an existing table (1 when it is empty)."""
    return stored_bytes(spark, path) / rows if rows else 1.0


def files_needed(rows: int, bytes_per_row: float, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(rows * bytes_per_row / target_bytes))
