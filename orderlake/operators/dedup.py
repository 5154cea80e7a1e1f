"""Newest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def newest_first(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str]) -> WindowSpec:
    """Each key's rows from the newest version to the oldest; ties go by all remaining columns."""
    ties = [c for c in df.columns if c not in keys and c not in order_desc]
    return Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in [*order_desc, *ties]])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order_desc`` (NULLs sort last).

    Rows that tie on every ordering column are ranked by their remaining columns, in column
    order, greatest first, so the same input always keeps the same row, also when a lost task
    is recomputed. ``row_number() == 1`` over the key lets Spark plan a ``WindowGroupLimit``
    that drops superseded versions before the shuffle, so only one row per key and map task
    crosses the network.
    """
    return (df.withColumn("_version_rank", F.row_number().over(newest_first(df, keys, order_desc)))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))
