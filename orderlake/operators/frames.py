"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (a global aggregate) to every row of ``df``.

    ``one_row`` must be a global aggregate or a projection of one, so it has exactly one row;
    it is broadcast, and the join emits exactly one output row per input row.
    """
    return df.crossJoin(F.broadcast(one_row))
