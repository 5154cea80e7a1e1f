"""Weekly order forecasts.

One store's weeks are too few orders to show a trend, so the trend is fitted on all stores together and
shared out by each store's part of recent orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import ts_literal
from orderlake.operators.frames import attach_one_row

TREND_WEEKS, SHARE_WEEKS = 52, 26
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def weekly_counts(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Orders per store and week; week 0 starts at ``cutoff``, earlier ones count down."""
    since = F.timestamp_diff("MICROSECOND", ts_literal(cutoff), F.col("order_date"))
    return (orders.groupBy("store_id", F.floor(since / F.lit(WEEK_MICROS)).cast("int").alias("week"))
            .agg(F.count(F.lit(1)).alias("orders")))


def store_forecast(weekly: DataFrame, cutoff: datetime, weeks: int) -> DataFrame:
    """Per store with an order before ``cutoff`` and each of the ``weeks`` after it: the orders that came and
    the ``forecast``, learned from earlier weeks only.

    ``weekly`` comes from ``weekly_counts`` and is read several times. Without orders in the last
    half year a store's forecast is 0.
    """
    past = weekly.where("week < 0")
    totals = (weekly.sparkSession.range(-TREND_WEEKS, 0).select(F.col("id").cast("int").alias("week"))
              .join(past.groupBy("week").agg(F.sum("orders").alias("n")), "week", "left").fillna(0, ["n"]))
    recent = F.when(F.col("week") >= -SHARE_WEEKS, F.col("orders"))
    trend = totals.agg(F.regr_slope("n", "week").alias("slope"), F.regr_intercept("n", "week").alias("level"),
                       F.sum(F.when(F.col("week") >= -SHARE_WEEKS, F.col("n"))).alias("all_recent"))
    stores = past.groupBy("store_id").agg(F.coalesce(F.sum(recent), F.lit(0)).alias("recent"))
    grid = stores.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    share = F.coalesce(F.try_divide(F.col("recent"), F.col("all_recent")), F.lit(0.0))
    expected = F.greatest(F.col("level") + F.col("slope") * F.col("week"), F.lit(0.0)) * share
    return (attach_one_row(grid, trend).join(weekly, ["store_id", "week"], "left")
            .select("store_id", F.date_add(F.lit(cutoff.date()), F.col("week") * 7).alias("week_start"),
                    F.coalesce("orders", F.lit(0)).alias("orders"), expected.alias("forecast")))
