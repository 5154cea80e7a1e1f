"""Reports on what the warehouse knew at earlier moments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import trimmed_title, ts_literal
from orderlake.operators.cleanse import clean_order_rows
from orderlake.operators.known import at_moments, current_at, with_replacement
from orderlake.operators.kpis import BOOKED, with_status
from orderlake.plans.common import REPORT_AS_OF, JobContext
from orderlake.plans.parts import ChangeParts
from orderlake.sources.feeds import CUSTOMERS, ORDERS

FIRST_SNAPSHOT = datetime(2023, 2, 1)
RECENT_DAYS = 90
MONEY = "decimal(22,2)"


def _order_versions(ctx: JobContext) -> DataFrame:
    return clean_order_rows(with_replacement(ctx.feed(ORDERS.name), ORDERS))


def month_end_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked orders and revenue of each month as known at its end, and as known now.

    Both states come from one pass over the order versions: a version is judged at the end of the month
    that it is dated in. An order that moved to another month is removed from the one and added to the other.
    """
    month_end = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz")
    states = {"reported": current_at(month_end), "now": F.col("replaced_at").isNull()}
    booked = with_status(_order_versions(JobContext.create(spark, source_dir)), BOOKED)
    # Grouping by order first needs no further shuffle: the versions are already together.
    orders = (booked.withColumns(states).where("reported or now").groupBy("order_id", "order_year", "order_month")
              .agg(*[F.max(s).alias(s) for s in states],
                   *[F.sum(F.when(F.col(s), F.col("total_amount"))).alias(f"revenue_{s}") for s in states]))
    revenue = lambda s: F.coalesce(F.sum(f"revenue_{s}"), F.lit(0)).cast(MONEY).alias(f"revenue_{s}")
    return (orders.groupBy("order_year", "order_month")
            .agg(*[F.count_if(s).alias(f"orders_{s}") for s in states], *[revenue(s) for s in states],
                 F.count_if(F.col("now") & ~F.col("reported")).alias("orders_added"),
                 F.count_if(F.col("reported") & ~F.col("now")).alias("orders_removed")))


def month_starts(first: datetime, last: datetime) -> list[datetime]:
    """Midnight of the first day of each month from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    found = [datetime(m // 12, m % 12 + 1, 1) for m in months]
    return [m for m in found if first <= m <= last]


def customer_features(orders: DataFrame, customers: DataFrame, snapshots: list[datetime]) -> DataFrame:
    """Per snapshot and customer with a booked order: recency, orders, spend, returns and tier as known then.

    ``orders`` (cleaned) and ``customers`` are versions with ``replaced_at``.
    """
    at, date = F.col("snapshot"), F.col("order_date")
    booked = F.col("status").isin(*BOOKED)
    recent = booked & (date >= at - F.expr(f"INTERVAL {RECENT_DAYS} DAYS"))
    spend = lambda which: F.coalesce(F.sum(F.when(which, F.col("total_amount"))), F.lit(0)).cast(MONEY)
    wanted = (orders.where(booked | (F.col("status") == "Returned"))
              .select("customer_id", "status", "order_date", "total_amount", "landed_at", "replaced_at"))
    found = (at_moments(wanted, snapshots, "snapshot").where(date < at).groupBy("snapshot", "customer_id")
             .agg(F.max(F.when(booked, date)).alias("_last"), F.count_if(booked).alias("orders_total"),
                  spend(booked).alias("spend_total"), F.count_if(recent).alias("orders_90d"),
                  spend(recent).alias("spend_90d"), F.count_if(~booked).alias("returned_orders"))
             .where("orders_total > 0"))
    tiers = at_moments(customers.select("customer_id", trimmed_title("loyalty_tier").alias("loyalty_tier"),
                                        "landed_at", "replaced_at"), snapshots, "snapshot")
    return (found.join(tiers, ["snapshot", "customer_id"], "left")
            .select(at.cast("date").alias("snapshot_date"), "customer_id",
                    F.datediff(at.cast("date"), F.col("_last").cast("date")).alias("recency_days"), "orders_total",
                    "spend_total", "orders_90d", "spend_90d", "returned_orders", "loyalty_tier"))


def customer_feature_history(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                             first: datetime = FIRST_SNAPSHOT, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Training features of every customer at each month start from ``first`` to ``as_of``.

    Each snapshot uses only rows that had landed before it, so nothing that became known later leaks in, and
    a stored snapshot never changes. Snapshots are kept in the lake; a run computes those that are missing.
    """
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    wanted = month_starts(first, as_of)
    parts = ChangeParts(ctx, "gold", "customer_features")
    stored = parts.rows()
    known = {r.snapshot_date for r in stored.select("snapshot_date").distinct().collect()} if stored else set()
    missing = [m for m in wanted if m.date() not in known]
    if missing:
        # What landed after the last missing snapshot is unknown to all of them.
        landed = F.col("landed_at") < ts_literal(missing[-1])
        orders = clean_order_rows(with_replacement(ctx.feed(ORDERS.name).where(landed), ORDERS))
        customers = with_replacement(ctx.feed(CUSTOMERS.name).where(landed), CUSTOMERS)
        parts.add(len(parts.committed()), customer_features(orders, customers, missing), "snapshot_date")
    return parts.rows().where(F.col("snapshot_date").between(first.date(), as_of.date()))
