"""Distinct customers by period against exact counts, and later runs against a fresh one."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.operators.cleanse import orders_current
from orderlake.plans.periods import customers_by_period


def exact(spark, source):
    rows = (orders_current(spark.read.parquet(f"{source}/order_headers.parquet"))
            .where(F.col("status").isin("Delivered", "Shipped", "Processing"))
            .select(F.date_format("order_date", "yyyy-MM").alias("m"), "customer_id").collect())
    months = sorted({r.m for r in rows})
    found = {}
    for start in months:
        orders, customers = 0, set()
        for end in months[months.index(start):]:
            own = [r.customer_id for r in rows if r.m == end]
            orders += len(own)
            customers |= set(own)
            found[start, end] = orders, len(customers)
    return found


def check(df, expected):
    found = {(r.from_month, r.to_month): (r.orders, r.customers) for r in df.collect()}
    assert found.keys() == expected.keys()
    for key, (orders, customers) in expected.items():
        assert found[key][0] == orders and abs(found[key][1] - customers) <= max(2, 0.05 * customers)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_of_all_periods(spark, data_root, folder):
    check(customers_by_period(spark, f"{data_root}/{folder}"), exact(spark, f"{data_root}/{folder}"))


def test_later_runs_follow_changes(spark, sf0001, tmp_path, lake_root):
    """The feed arrives in pieces. Made up for the test: some orders then move to another month, one of them twice."""
    feed = spark.read.parquet(f"{sf0001}/order_headers.parquet")
    moved = lambda ids, date, at: feed.where(F.col("order_id").isin(*ids)).dropDuplicates(["order_id"]).withColumns(
        {"order_date": F.lit(date).cast("timestamp_ntz"), "last_modified": F.lit(at).cast("timestamp_ntz"),
         "landed_at": F.lit(at).cast("timestamp_ntz"), "status": F.lit("Shipped")})
    ids = [r.order_id for r in feed.select("order_id").distinct().orderBy("order_id").limit(5).collect()]
    early = feed.where(F.col("landed_at") < F.lit(datetime(2025, 10, 1)))
    steps = [early, feed, feed.union(moved(ids, datetime(2024, 5, 5), datetime(2026, 2, 1)))]
    steps.append(steps[-1].union(moved(ids[:1], datetime(2025, 3, 3), datetime(2026, 2, 2))))
    steps.append(steps[-1])  # nothing new: no summary is added
    for number, rows in enumerate(steps):
        source = str(tmp_path / f"source-{number}")
        rows.write.parquet(f"{source}/order_headers.parquet")
        check(customers_by_period(spark, source, lake_root), exact(spark, source))
    assert spark.read.parquet(f"{lake_root}/gold/customer_months_parts/*").groupBy("seen_until").count().count() == 4
