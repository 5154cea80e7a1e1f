"""Recovery of changes that incremental loads missed.

An incremental load takes the rows changed after the stored mark. A row that lands later than a load
whose mark already covers its change time is therefore never taken. This job lands such rows in bronze,
merges them into silver like any other batch, and reports what that changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import ts_literal
from orderlake.operators.cleanse import (CUSTOMER_COLUMNS, ORDER_COLUMNS, ORDER_LINE_COLUMNS,
                                         PRODUCT_COLUMNS)
from orderlake.operators.reconcile import behind_marks, lacking_copies, table_changes, union_all
from orderlake.plans.bronze import BRONZE, land_rows, stored_marks
from orderlake.plans.common import REPORT_AS_OF, JobContext, materialized
from orderlake.plans.warehouse import silver_stage, stored_silver, unmerged_rows
from orderlake.sources.feeds import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, Feed

# The feeds extracted by change time, and what their silver tables hold.
SILVER_COLUMNS = {CUSTOMERS: CUSTOMER_COLUMNS, PRODUCTS: PRODUCT_COLUMNS, ORDERS: ORDER_COLUMNS,
                  ORDER_LINES: ORDER_LINE_COLUMNS}


def missed_rows(ctx: JobContext, feed: Feed) -> DataFrame:
    """The feed's rows that landed behind the marks, whether recovered since or not."""
    rows = ctx.feed(feed.name)
    return behind_marks(rows.withColumn("table_name", F.lit(feed.name)), stored_marks(ctx)).select(*rows.columns)


def land_missed(ctx: JobContext, feed: Feed) -> int:
    """Append the missed rows that bronze lacks; returns their number.

    Bronze itself says which rows are there, each with its number of copies, so a run that stopped
    half-way or a second run lands nothing twice. Only bronze rows landed after the first load can
    equal a missed one, and this filter reaches the scan.
    """
    missed = materialized(missed_rows(ctx, feed))
    if ctx.lake.has_table(BRONZE, feed.name):
        first_run = stored_marks(ctx).where(F.col("table_name") == feed.name).agg(F.min("last_run_at")).first()[0]
        present = ctx.lake.read(BRONZE, feed.name, merge_schema=True)
        if first_run is not None:
            present = present.where(F.col("landed_at") > ts_literal(first_run))
        missed = materialized(lacking_copies(missed, present))
    if missed.isEmpty():
        return 0
    return int(land_rows(ctx, feed.name, missed, ctx.started_at)["rows"])


def recover_missed_changes(spark: SparkSession, source_dir: str, lake_root: str,
                           as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Land what earlier loads into the lake missed, merge it, and list every key whose silver row that
    changes: table_name, key_id and effect (added, removed or changed).

    ``removed`` means that the newest version voids the row, such as a line of quantity 0. A missed row
    older than what silver holds changes nothing and isn't listed. Rows that an earlier run landed but
    didn't merge are merged and listed too. A second call finds nothing to do and returns no rows.
    """
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    for feed in SILVER_COLUMNS:
        land_missed(ctx, feed)
    pending = {feed: found[0].select(feed.key).distinct() for feed in SILVER_COLUMNS
               if (found := unmerged_rows(ctx, feed)) is not None}
    before = stored_silver(ctx)
    silver_stage(ctx)
    after = stored_silver(ctx)
    effects = [spark.createDataFrame([], "table_name string, key_id bigint, effect string")]
    for feed, keys in pending.items():
        new = after[feed.silver_table].select(*SILVER_COLUMNS[feed])
        old = before[feed.silver_table].select(*new.columns) if feed.silver_table in before else new.where("false")
        touched = [state.join(keys, feed.key, "left_semi") for state in (old, new)]
        effects.append(table_changes(*touched, feed.key).select(
            F.lit(feed.name).alias("table_name"), F.col(feed.key).cast("bigint").alias("key_id"), "effect"))
    return union_all(effects)
