"""Distinct customers over any run of months, from one summary per month.

Distinct counts don't add up, but their sketches can be merged: a month's summary holds a sketch of its
customers, and a period's count comes from the merged sketches of its months. The orders are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.kpis import BOOKED
from orderlake.operators.known import with_replacement
from orderlake.sources.feeds import ORDERS

SKETCH_BITS = 14  # a standard error of 0.8 % and at most 16 KB a sketch


def month_summaries(cleaned: DataFrame) -> DataFrame:
    """Per month that any version of an order is dated in: its booked ``orders``, a sketch of their
    ``customers``, and ``linked``: other months that its orders were dated in at some time.

    ``cleaned`` holds all landed versions of the orders, with a normalised status.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    versions = with_replacement(cleaned, ORDERS)
    counted = F.col("replaced_at").isNull() & F.col("status").isin(*BOOKED)
    summaries = versions.groupBy(month).agg(
        F.count_if(counted).alias("orders"),
        F.hll_sketch_agg(F.when(counted, F.col("customer_id")), SKETCH_BITS).alias("customers"))
    moved = (cleaned.groupBy("order_id").agg(F.collect_set(month).alias("months")).where(F.size("months") > 1)
             .select(F.explode("months").alias("month"), "months").select("month", F.explode("months").alias("other")))
    linked = moved.where("month != other").groupBy("month").agg(F.collect_set("other").alias("linked"))
    return summaries.join(linked, "month", "left")


def by_period(summaries: DataFrame) -> DataFrame:
    """One row per pair of months with booked orders: ``orders`` and distinct ``customers`` from the start of
    ``from_month`` to the end of ``to_month``. ``summaries`` is read twice."""
    booked = summaries.where("orders > 0")
    months = F.array(*[F.lit(r.month) for r in booked.select("month").collect()]).cast("array<string>")
    starts = F.explode(F.filter(months, lambda m: m <= F.col("month"))).alias("from_month")
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return (booked.select(starts, F.col("month").alias("to_month"), "orders", "customers")
            .select("from_month", "to_month", F.sum("orders").over(so_far).alias("orders"),
                    F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).alias("customers")))
