"""Appending a batch that brings new columns to a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.sources.lake import Lake


def append_evolving(lake: Lake, layer: str, table: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to a table whose stored files may lack some of its columns.

    The new files carry the new columns; reading with schema merging unions the columns by
    name, so older rows read NULL in a column they never had. Nothing stored is rewritten.
    """
    lake.append(batch, layer, table)
    return lake.read(layer, table, merge_schema=True)
