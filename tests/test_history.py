"""Reports on earlier states of the feeds: later rows change nothing, and stored snapshots are kept."""

from datetime import datetime

from pyspark.sql import functions as F

from orderlake.operators.known import at_moments, with_replacement
from orderlake.plans.history import customer_feature_history, month_starts
from orderlake.sources.feeds import ORDERS


def test_versions_follow_landing_times(spark):
    # Made-up versions: the change of day 5 lands after that of day 6, and one row lands twice.
    day = lambda d: datetime(2025, 1, d)
    rows = [(1, "a", day(1), day(2)), (1, "a", day(1), day(2)), (1, "b", day(5), day(9)), (1, "c", day(6), day(7)),
            (2, "x", day(3), day(8))]
    feed = spark.createDataFrame(rows, "order_id long, status string, last_modified timestamp_ntz, landed_at timestamp_ntz")
    versions = with_replacement(feed, ORDERS)
    found = at_moments(versions, [day(2), day(3), day(7), day(8), day(10)], "at")
    assert sorted((r["at"].day, r["order_id"], r["status"]) for r in found.collect()) == [
        (3, 1, "a"), (7, 1, "a"), (8, 1, "c"), (10, 1, "c"), (10, 2, "x")]


def test_later_runs_add_only_missing_snapshots(spark, sf0001, lake_root):
    early, late = datetime(2025, 6, 1), datetime(2025, 9, 1)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    first = rows(customer_feature_history(spark, sf0001, lake_root, as_of=early))
    stored = spark.read.parquet(f"{lake_root}/gold/customer_features_parts/*").count()
    both = customer_feature_history(spark, sf0001, lake_root, as_of=late)
    assert rows(both.where(F.col("snapshot_date") <= early.date())) == first
    assert both.count() == spark.read.parquet(f"{lake_root}/gold/customer_features_parts/*").count() > stored
    assert rows(both) == rows(customer_feature_history(spark, sf0001, as_of=late))


def test_month_starts():
    assert month_starts(datetime(2024, 11, 15), datetime(2025, 2, 1)) == [
        datetime(2024, 12, 1), datetime(2025, 1, 1), datetime(2025, 2, 1)]
