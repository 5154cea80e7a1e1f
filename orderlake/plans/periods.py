"""Customers of any run of months, from monthly summaries that are kept in the lake."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import ts_literal
from orderlake.operators.cleanse import clean_order_rows
from orderlake.operators.periods import by_period, month_summaries
from orderlake.plans.common import JobContext, materialized
from orderlake.plans.parts import ChangeParts
from orderlake.sources.feeds import ORDERS


def _dated_in(months: set[str]) -> Column:
    """Order dates in ``months`` ('yyyy-MM'), as ranges that the scan can use to skip files."""
    def one(label: str) -> Column:
        year, month = map(int, label.split("-"))
        following = datetime(year + month // 12, month % 12 + 1, 1)
        return (F.col("order_date") >= ts_literal(datetime(year, month, 1))) & (F.col("order_date") < ts_literal(following))

    return reduce(or_, map(one, sorted(months)), F.lit(False))


def _newest(parts: ChangeParts) -> DataFrame | None:
    """Each month's newest stored summary."""
    rows = parts.rows()
    if rows is None:
        return None
    summary = F.max_by(F.struct("orders", "customers", "linked"), "seen_until").alias("s")
    return rows.groupBy("month").agg(summary).select("month", "s.*")


def refresh_months(ctx: JobContext, parts: ChangeParts) -> None:
    """Summarise the months that changed since the last run, or all in the first.

    A month changed if an order landed whose versions were ever dated in it. Of older orders outside these
    months only ids and dates are read, to find out where an order was before. ``linked`` months are read too:
    an order that once left a changed month has its current version there.
    """
    feed = ctx.feed(ORDERS.name)
    until = feed.agg(F.max("landed_at")).first()[0]
    stored = _newest(parts)
    if until is None:
        return
    if stored is None:
        wanted, rows = None, feed
    else:
        seen = parts.rows().agg(F.max("seen_until")).first()[0]
        changed = feed.where(F.col("landed_at") > ts_literal(seen)).select("order_id").distinct()
        month = F.date_format("order_date", "yyyy-MM").alias("month")
        wanted = {r.month for r in feed.select("order_id", "order_date").join(changed, "order_id", "left_semi")
                  .select(month).distinct().collect()}
        if not wanted:
            return
        linked = stored.where(F.col("month").isin(*wanted)).select(F.explode("linked")).distinct().collect()
        rows = feed.where(_dated_in(wanted | {r[0] for r in linked}))
    summaries = month_summaries(clean_order_rows(rows.where(F.col("landed_at") <= ts_literal(until))))
    if wanted is not None:
        summaries = summaries.where(F.col("month").isin(*wanted))
    parts.add(len(parts.committed()), summaries.withColumn("seen_until", ts_literal(until)), "month")


def customers_by_period(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Booked orders and distinct customers of every period from one month to another.

    Customers are estimated with a standard error of 0.8 %; orders are exact.
    """
    ctx = JobContext.create(spark, source_dir, lake_root)
    parts = ChangeParts(ctx, "gold", "customer_months")
    refresh_months(ctx, parts)
    stored = _newest(parts)
    if stored is None:
        return spark.createDataFrame([], "from_month string, to_month string, orders bigint, customers bigint")
    return by_period(materialized(stored))
