"""What the warehouse knew at earlier moments.

A feed keeps every landed version of a key, so its state at any moment follows from landing times: a row was
the current version from its own landing until a newer version landed. Late changes count from when they
arrived, not from when they happened.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import ts_literal
from orderlake.operators.dedup import newest_first
from orderlake.sources.feeds import Feed


def with_replacement(rows: DataFrame, feed: Feed) -> DataFrame:
    """The rows of ``feed`` that were current at some moment, with ``replaced_at``: when a newer version
    landed (NULL for the version that is current now).

    One window per key finds this for all moments at once. Rows that landed after a newer version, and
    exact copies, were never current and are left out.
    """
    newer = newest_first(rows, [feed.key], feed.version_order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("replaced_at", F.min("landed_at").over(newer))
            .where(F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("landed_at"))))


def current_at(moment: Column) -> Column:
    """True for the version that a table built from all rows landed before ``moment`` would hold."""
    return (F.col("landed_at") < moment) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= moment))


def at_moments(versions: DataFrame, moments: Sequence[datetime], name: str) -> DataFrame:
    """The state at each of ``moments``: one row per moment (column ``name``) and key known then."""
    listed = F.array(*[ts_literal(m) for m in moments])
    return versions.withColumn(name, F.explode(F.filter(listed, current_at)))
