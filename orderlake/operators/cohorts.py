"""Acquisition cohorts and monthly retention.

A customer's cohort is the month of their first booked order. Retention counts, per cohort and
month offset, the distinct customers ordering at that offset.

Orders are first reduced to one row per customer and month with a partial aggregate, so a
customer with a very large number of orders (a guest checkout account) contributes at most one
row per month to the window that finds each customer's first month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import percent, year_month_label

COHORT_COLUMNS = ["cohort_year", "cohort_month", "order_period_months", "active_customers",
                  "cohort_label", "cohort_size", "retention_rate"]


def acquisition_cohorts(booked_orders: DataFrame) -> DataFrame:
    """Per customer: first booked order date, its year, month and label, and booked orders."""
    firsts = (booked_orders.groupBy("customer_id")
              .agg(F.min("order_date").alias("first_order_date"),
                   F.count(F.lit(1)).alias("booked_orders")))
    return firsts.select(
        "customer_id", "first_order_date",
        F.year("first_order_date").alias("cohort_year"),
        F.month("first_order_date").alias("cohort_month"),
        F.date_format("first_order_date", "yyyy-MM").alias("cohort_label"),
        "booked_orders")


def cohort_retention(booked_orders: DataFrame) -> DataFrame:
    """One row per cohort and month offset with at least one booked order.

    ``retention_rate`` is the percent of the cohort (its customers at offset 0) active at that
    offset, rounded to 2 places.
    """
    month_index = F.col("order_year") * 12 + F.col("order_month") - 1
    active = booked_orders.select("customer_id", month_index.alias("m")).distinct()
    first = F.min("m").over(Window.partitionBy("customer_id"))
    offsets = active.withColumn("c", first).withColumn("order_period_months",
                                                       (F.col("m") - F.col("c")).cast("int"))
    cells = (offsets.groupBy("c", "order_period_months")
             .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("order_period_months") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("c"))
    cohort_year = (F.floor(F.col("c") / 12)).cast("int")
    cohort_month = (F.col("c") % 12 + 1).cast("int")
    return (cells.withColumn("cohort_size", size)
            .select(cohort_year.alias("cohort_year"), cohort_month.alias("cohort_month"),
                    "order_period_months", "active_customers",
                    year_month_label(cohort_year, cohort_month).alias("cohort_label"),
                    "cohort_size",
                    percent("active_customers", "cohort_size", 2).alias("retention_rate")))


MATRIX_MONTHS = 36  # offsets that the grid always has


def cohort_matrix(spark: SparkSession, retention: DataFrame) -> DataFrame:
    """Cohort-by-offset grid: one row per cohort, column ``Mk`` = retention at offset k.

    Columns run from M0 to M35, or to the greatest offset present if that is greater; gaps are NULL.
    That offset is read first (one small aggregate over the cohort table, which has at most
    cohorts x offsets rows).
    """
    top = retention.agg(F.max("order_period_months")).first()[0]
    offsets = list(range(max(MATRIX_MONTHS, (top or 0) + 1)))
    grid = (retention.groupBy("cohort_label")
            .pivot("order_period_months", offsets)
            .agg(F.first("retention_rate")))
    return grid.select("cohort_label",
                       *[F.col(str(k)).cast("double").alias(f"M{k}") for k in offsets])
