"""The right to erasure, carried out on the stored customer history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import ts_literal
from orderlake.operators.erasure import erase_deactivated, newly_erased
from orderlake.plans.common import REPORT_AS_OF, JobContext, materialized
from orderlake.plans.customers import HISTORY_TABLE, SCD2_OUTPUT, SILVER, scd2_history_replay

META, AUDIT_TABLE = "meta", "erasure_audit"
AUDIT_SCHEMA = "customer_id bigint, versions bigint, erased_at timestamp_ntz, run_id string"
AUDIT_DAYS = 90


def earlier_states(ctx: JobContext) -> list[str]:
    """Folders of customer history states that an erasure replaced.

    No reader of the lake opens them, but their files still hold the erased values. The library removes
    no files of earlier runs, so whoever keeps the lake must delete these folders.
    """
    return ctx.lake.superseded_paths(SILVER, HISTORY_TABLE)


def audit_rows(ctx: JobContext) -> DataFrame:
    """One row per erased customer: when and by which run, and how many versions were emptied."""
    stored = ctx.lake.read_snapshot(META, AUDIT_TABLE)
    return stored if stored is not None else ctx.spark.createDataFrame([], AUDIT_SCHEMA)


def customer_erasure(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                     as_of: datetime = REPORT_AS_OF, now: datetime | None = None) -> DataFrame:
    """Empty the personal data of deactivated customers in every version; returns the whole history.

    A lake without a history gets it from the feed, and only its erased state is ever written. Each
    newly erased customer adds an audit row without personal data; audit rows older than ``AUDIT_DAYS``
    at ``now`` (default: the start of the run) are left out of the audit table. A run that finds nobody
    new to erase writes no history.
    """
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    now = now or ctx.started_at
    stored = ctx.lake.read_snapshot(SILVER, HISTORY_TABLE)
    before = stored if stored is not None else scd2_history_replay(spark, source_dir, as_of).withColumns(ctx.silver_stamp())
    after = erase_deactivated(before)
    found = materialized(newly_erased(before, after))
    any_new = not found.isEmpty()
    audit = audit_rows(ctx)
    oldest = ts_literal(now - timedelta(days=AUDIT_DAYS))
    if any_new or not audit.where(F.col("erased_at") < oldest).isEmpty():
        added = found.select("customer_id", "versions", ts_literal(now).alias("erased_at"), F.lit(ctx.run_id).alias("run_id"))
        ctx.lake.write_snapshot(audit.where(F.col("erased_at") >= oldest).unionByName(added), META, AUDIT_TABLE)
    if any_new or stored is None:
        ctx.lake.write_snapshot(after, SILVER, HISTORY_TABLE)
    return ctx.lake.read_snapshot(SILVER, HISTORY_TABLE).select(*SCD2_OUTPUT)
