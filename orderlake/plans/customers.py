"""Type 2 customer history: stored merges per load, full replay, and the change log.

Tracked attributes open a new version when they change; every other attribute is updated in
place on the current version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import email_is_valid, trimmed_lower, ts_literal
from orderlake.operators.cleanse import CUSTOMER_COLUMNS, clean_customer_rows, newest_versions
from orderlake.operators.dedup import latest_per_key
from orderlake.operators.identities import persons
from orderlake.operators.merge import SCD2_COLUMNS, change_log, scd2_from_history, scd2_merge
from orderlake.plans.common import REPORT_AS_OF, JobContext, materialized
from orderlake.sources.feeds import CUSTOMERS

SILVER = "silver"
HISTORY_TABLE = "silver_customers"
CHANGE_LOG_TABLE = "scd2_change_log"
TRACKED = ["address_line1", "city", "country", "email", "loyalty_tier"]
SCD2_OUTPUT = CUSTOMER_COLUMNS + SCD2_COLUMNS

# Default load instants: the first load covers changes up to FIRST_LOAD_AT, the second the rest.
FIRST_LOAD_AT = datetime(2025, 12, 15)
SECOND_LOAD_AT = datetime(2026, 1, 1)


def load_batch(feed: DataFrame, after: datetime | None, upto: datetime | None,
               as_of: datetime) -> DataFrame:
    """The rows changed in ``(after, upto]``, reduced to the newest per customer and cleaned."""
    rows = feed
    if after is not None:
        rows = rows.where(F.col("last_modified") > ts_literal(after))
    if upto is not None:
        rows = rows.where(F.col("last_modified") <= ts_literal(upto))
    return clean_customer_rows(newest_versions(rows, CUSTOMERS), as_of).select(*CUSTOMER_COLUMNS)


def two_load_batches(ctx: JobContext, first_at: datetime, second_at: datetime):
    """The first load takes changes up to ``first_at``; the second every change after it
    (``second_at`` is when the second load runs, its effective time)."""
    feed = ctx.feed(CUSTOMERS.name)
    return (load_batch(feed, None, first_at, ctx.as_of),
            load_batch(feed, first_at, None, ctx.as_of))


def merge_load(ctx: JobContext, batch: DataFrame, effective_at: datetime,
               incremental: bool = False) -> DataFrame:
    """Merge one load into the stored history: close and open versions in one new state.

    ``incremental`` marks a load of recent changes, small next to the history.
    """
    stored = ctx.lake.read_snapshot(SILVER, HISTORY_TABLE)
    merged = scd2_merge(stored, batch, "customer_id", TRACKED, ts_literal(effective_at),
                        stamp=ctx.silver_stamp(), small_batch=incremental)
    ctx.lake.write_snapshot(merged, SILVER, HISTORY_TABLE)
    return ctx.lake.read_snapshot(SILVER, HISTORY_TABLE)


def silver_customers_scd2(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                          first_at: datetime = FIRST_LOAD_AT,
                          second_at: datetime = SECOND_LOAD_AT,
                          as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Type 2 history after two loads merged into the stored silver customer table."""
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    first, second = two_load_batches(ctx, first_at, second_at)
    merge_load(ctx, first, first_at)
    # Stored first, as the merge meets the history with it in several joins.
    return merge_load(ctx, materialized(second), second_at, incremental=True).select(*SCD2_OUTPUT)


def scd2_history_replay(spark: SparkSession, source_dir: str,
                        as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The full type 2 history, as if the feed were applied one day at a time in order.

    Each day's newest row per customer becomes a change row at its own change time; windows over
    the customer turn the change rows into versions in a single distributed pass.
    """
    ctx = JobContext.create(spark, source_dir, as_of=as_of)
    feed = ctx.feed(CUSTOMERS.name).withColumn("_day", F.to_date("last_modified"))
    daily = (latest_per_key(feed, ["customer_id", "_day"], CUSTOMERS.version_order)
             .transform(lambda df: clean_customer_rows(df, ctx.as_of))
             .select(*CUSTOMER_COLUMNS))
    return scd2_from_history(daily, "customer_id", TRACKED, "last_modified")


def customer_change_log(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                        first_at: datetime = FIRST_LOAD_AT, second_at: datetime = SECOND_LOAD_AT,
                        as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per customer of the second load: new key or tracked change, old and new values.

    The rows are appended to the change log table of the lake and returned.
    """
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    first, second = two_load_batches(ctx, first_at, second_at)
    changes = change_log(first, second, "customer_id", TRACKED, ts_literal(second_at))
    ctx.lake.append(changes.withColumn("_run_id", F.lit(ctx.run_id)), SILVER, CHANGE_LOG_TABLE)
    return (ctx.lake.read(SILVER, CHANGE_LOG_TABLE).where(F.col("_run_id") == ctx.run_id)
            .drop("_run_id"))


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer account with its person: accounts that ever shared a valid email, over any number of steps."""
    rows = JobContext.create(spark, source_dir).feed(CUSTOMERS.name)
    email = trimmed_lower("email")
    accounts = rows.select("customer_id", F.when(email_is_valid(email), email).alias("email"))
    return persons(accounts, "customer_id", "email", materialized)
