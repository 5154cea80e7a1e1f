"""What every job shares: its context (source folder, lake, run id, clock) and table writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import ts_literal
from orderlake.operators.merge import upsert, upsert_newest
from orderlake.session import apply_session_defaults, fresh_lake_root, new_run_id, utc_now
from orderlake.sources.feeds import read_feed, read_table, table_path
from orderlake.sources.lake import Lake, path_exists

# Instant the reports are computed for. Every job takes ``as_of`` / ``now`` so that another
# instant can be used; these defaults are the end of the data set's business period.
REPORT_AS_OF = datetime(2026, 1, 1)


@dataclass
class JobContext:
    """Inputs of one job run: where the source tables are, where the lake is, and its clock."""
    spark: SparkSession
    source_dir: str
    lake: Lake
    run_id: str = field(default_factory=new_run_id)
    started_at: datetime = field(default_factory=utc_now)
    as_of: datetime = REPORT_AS_OF

    @classmethod
    def create(cls, spark: SparkSession, source_dir: str, lake_root: str | None = None,
               as_of: datetime = REPORT_AS_OF) -> "JobContext":
        apply_session_defaults(spark)
        lake = Lake(spark, lake_root or fresh_lake_root(spark))
        return cls(spark=spark, source_dir=source_dir, lake=lake, as_of=as_of)

    def feed(self, name) -> DataFrame:
        return read_feed(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def has_table(self, name: str) -> bool:
        return path_exists(self.spark, table_path(self.source_dir, name))

    def silver_stamp(self) -> dict:
        return {"_run_id": F.lit(self.run_id),
                "_silver_created_at": ts_literal(self.started_at)}

    def gold_stamp(self) -> dict:
        return {"_gold_created_at": ts_literal(self.started_at)}


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the session's checkpoint folder.

    Used when a job reads the same derived table several times (for example current orders in
    the KPI job): later reads scan the saved rows instead of repeating the newest-version
    shuffle, and the saved copy survives the loss of an executor.
    """
    return df.checkpoint(eager=True)


def store_upsert(ctx: JobContext, layer: str, table: str, rows: DataFrame,
                 keys: Sequence[str], version_order: Sequence[str] | None = None,
                 small_batch: bool = False) -> DataFrame:
    """Merge ``rows``, one per key, into a stored snapshot table and return the new stored state.

    With ``version_order`` the newest version wins; ``small_batch`` marks an incremental batch
    (see ``upsert_newest``).
    """
    stored = ctx.lake.read_snapshot(layer, table)
    if stored is None:
        merged = rows
    elif version_order:
        merged = upsert_newest(stored, rows, keys, version_order, small_batch=small_batch)
    else:
        merged = upsert(stored, rows, keys)
    ctx.lake.write_snapshot(merged, layer, table)
    return ctx.lake.read_snapshot(layer, table)


def store_snapshot(ctx: JobContext, layer: str, table: str, rows: DataFrame) -> DataFrame:
    """Replace a stored table by ``rows`` (a full snapshot) and return what was stored."""
    ctx.lake.write_snapshot(rows, layer, table)
    return ctx.lake.read_snapshot(layer, table)
