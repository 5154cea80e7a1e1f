"""Reading a whole source table, or its changes, over JDBC.

A JDBC read without partition options runs in one task on one connection. Given a numeric key
and its bounds, Spark splits the read into ``num_partitions`` range queries that run in
parallel; the change filter is pushed into each query's WHERE clause.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import ts_literal


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a table; with a partition column and bounds, in parallel range slices."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def jdbc_changes(spark: SparkSession, url: str, table: str, change_column: str, mark: datetime,
                 **scan_options) -> DataFrame:
    """Rows changed strictly after ``mark``; the filter is pushed down to the database."""
    return jdbc_scan(spark, url, table, **scan_options).where(
        F.col(change_column) > ts_literal(mark))
