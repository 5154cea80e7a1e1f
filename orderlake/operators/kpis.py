"""Monthly order KPIs, basket sizes and all-time customer value measures.

Order populations: **booked** orders are Delivered, Shipped or Processing; **fulfilled** orders
are Delivered or Shipped. Both sets are arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import percent, year_month_label
from orderlake.operators.frames import attach_one_row
from orderlake.operators.stats import approx_quantiles, lower_median

BOOKED = ("Delivered", "Shipped", "Processing")
FULFILLED = ("Delivered", "Shipped")

MONTHLY_KPI_COLUMNS = [
    "order_year", "order_month", "total_orders", "total_revenue", "unique_customers",
    "avg_order_value", "avg_basket_size", "avg_basket_lines", "repeat_purchase_rate",
    "avg_customer_ltv", "median_customer_ltv", "year_month",
]


def with_status(orders: DataFrame, statuses: Sequence[str]) -> DataFrame:
    return orders.where(F.col("status").isin(*statuses))


def monthly_order_metrics(orders: DataFrame, booked: Sequence[str] = BOOKED) -> DataFrame:
    """Booked orders per month: count, revenue, distinct customers and mean order value."""
    return (with_status(orders, booked)
            .groupBy("order_year", "order_month")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 F.try_divide(F.sum("total_amount"), F.count("total_amount")).cast("double")
                 .alias("avg_order_value")))


def baskets_from_fact(fact: DataFrame) -> DataFrame:
    """Per order in the sales fact: its month, units and line count."""
    return (fact.groupBy("order_year", "order_month", "order_id")
            .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")))


def baskets_from_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The same per-order baskets straight from order lines and orders.

    Lines are summed per order first (partially, before the shuffle) and only then meet the
    orders, so the join runs at order grain instead of line grain. Lines without an order drop
    out, as they do from the fact.
    """
    per_order = (lines.groupBy("order_id")
                 .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")))
    return per_order.join(orders.select("order_id", "order_year", "order_month"), "order_id")


def basket_size(baskets: DataFrame) -> DataFrame:
    """Mean units and lines per order per month, over orders of any status."""
    return (baskets.groupBy("order_year", "order_month")
            .agg(F.avg("units").cast("double").alias("avg_basket_size"),
                 F.avg("lines").cast("double").alias("avg_basket_lines")))


def customer_spend(orders: DataFrame, fulfilled: Sequence[str] = FULFILLED) -> DataFrame:
    """Per customer with a fulfilled order: order count and spend (NULL totals ignored)."""
    return (with_status(orders, fulfilled).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spend")))


def customer_value(spend: DataFrame) -> DataFrame:
    """One row: repeat purchase rate, mean and exact lower median of customer spend.

    The repeat rate is the percent of customers with more than one fulfilled order (NULL with
    no customers); mean and median are over non-NULL spends and are 0.0 when there are none.
    """
    rates = spend.agg(percent(F.count_if(F.col("orders") > 1), F.count(F.lit(1)), 2)
                      .alias("repeat_purchase_rate"),
                      F.try_divide(F.sum("spend"), F.count("spend")).cast("double").alias("_avg"))
    median = lower_median(spend, "spend")
    return attach_one_row(rates, median).select(
        "repeat_purchase_rate",
        F.coalesce("_avg", F.lit(0.0)).alias("avg_customer_ltv"),
        F.coalesce(F.col("median").cast("double"), F.lit(0.0)).alias("median_customer_ltv"))


def monthly_kpis(orders: DataFrame, baskets: DataFrame, booked: Sequence[str] = BOOKED,
                 fulfilled: Sequence[str] = FULFILLED) -> DataFrame:
    """Monthly booked-order KPIs with basket sizes; all-time customer value on every row.

    ``baskets`` comes from ``baskets_from_fact`` or ``baskets_from_lines``. Months without a
    booked order have no row. The one-row customer value table is broadcast.
    """
    value = customer_value(customer_spend(orders, fulfilled))
    return (monthly_order_metrics(orders, booked)
            .join(basket_size(baskets), ["order_year", "order_month"], "left")
            .transform(lambda df: attach_one_row(df, value))
            .withColumn("year_month", year_month_label("order_year", "order_month"))
            .select(*MONTHLY_KPI_COLUMNS))


def customer_ltv_approx(orders: DataFrame, fulfilled: Sequence[str] = FULFILLED,
                        accuracy: int = 10_000) -> DataFrame:
    """Customers, exact mean and approximate median of per-customer fulfilled spend.

    The median comes from a mergeable quantile sketch whose rank error is at most
    ``n / accuracy``; one pass, no ranking of the values.
    """
    spend = customer_spend(orders, fulfilled).where(F.col("spend").isNotNull())
    return spend.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.try_divide(F.sum("spend"), F.count("spend")).cast("double"), F.lit(0.0))
        .alias("avg_customer_ltv"),
        F.coalesce(approx_quantiles(spend, "spend", [0.5], accuracy)[0].cast("double"),
                   F.lit(0.0)).alias("median_customer_ltv"))


def headline_kpis(kpis: DataFrame) -> DataFrame:
    """The latest month's revenue, orders, customers and mean order value (rounded).

    Needs only ``year_month`` and the monthly order measures, so callers may pass
    ``monthly_order_metrics`` with a ``year_month`` label instead of the full KPI table.
    """
    latest = kpis.orderBy(F.col("year_month").desc()).limit(1)
    return latest.select(
        "year_month",
        F.round(F.col("total_revenue"), 2).cast("double").alias("total_revenue"),
        "total_orders", "unique_customers",
        F.round(F.col("avg_order_value"), 2).alias("avg_order_value"))


def kpi_series(kpis: DataFrame) -> DataFrame:
    """Monthly KPIs for charts: money and rates rounded to 2 places, counts unchanged."""
    def r2(c: str) -> F.Column:
        return F.round(F.col(c), 2).cast("double").alias(c)
    return kpis.select(
        "year_month", "order_year", "order_month", r2("total_revenue"), "total_orders",
        "unique_customers", r2("avg_order_value"), r2("avg_basket_size"),
        r2("avg_basket_lines"), r2("repeat_purchase_rate"), r2("avg_customer_ltv"),
        r2("median_customer_ltv"))
