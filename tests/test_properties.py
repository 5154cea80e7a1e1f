"""Invariants over whole query results."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.plans import customers, gold


def test_every_cohort_starts_at_full_retention(spark, sf001):
    cells = gold.gold_cohort_analysis(spark, sf001)
    first = cells.where("order_period_months = 0")
    assert first.where("retention_rate <> 100.0 OR active_customers <> cohort_size").count() == 0
    assert first.count() == cells.select("cohort_label").distinct().count()
    grid = gold.cohort_matrix(spark, sf001)
    assert grid.where("M0 IS NULL OR M0 <> 100.0").count() == 0


def check_intervals(history):
    by_key = Window.partitionBy("customer_id").orderBy("scd_version")
    checked = history.withColumns({
        "prev_end": F.lag("effective_end_date").over(by_key),
        "prev_version": F.lag("scd_version").over(by_key),
    })
    # versions count up from 1 without gaps, each starts where the previous one ended,
    # and only the last version of a key is open and current
    assert checked.where("prev_version IS NULL AND scd_version <> 1").count() == 0
    assert checked.where("prev_version IS NOT NULL AND scd_version <> prev_version + 1").count() == 0
    assert checked.where("prev_end IS NOT NULL AND prev_end <> effective_start_date").count() == 0
    assert history.where("is_current <> (effective_end_date IS NULL)").count() == 0
    assert (history.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("c"))
            .where("c <> 1").count() == 0)


def test_type2_intervals_abut(spark, sf001):
    check_intervals(customers.silver_customers_scd2(spark, sf001))
    check_intervals(customers.scd2_history_replay(spark, sf001))
