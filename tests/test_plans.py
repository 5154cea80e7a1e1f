"""Physical plan shape: pushed filters, partial dedup, no Python evaluation."""

from orderlake.plans import bronze, gold, ops, silver


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_extract_pushes_the_mark_into_the_scan(spark, sf001):
    plan = bronze.incremental_extract_orders(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(last_modified), GreaterThan(last_modified," in plan


def test_newest_version_is_limited_before_the_shuffle(spark, sf001):
    plan = silver.customers_cleaned(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_queries_stay_in_the_jvm(spark, sf001):
    for df in (gold.gold_monthly_kpis(spark, sf001), gold.cohort_matrix(spark, sf001),
               ops.dashboard_overview(spark, sf001), gold.rfm_quantile_scores(spark, sf001)):
        plan = executed(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_incremental_type2_merge_does_not_shuffle_the_history(spark, sf001, tmp_path):
    from orderlake.functions import ts_literal
    from orderlake.operators.merge import scd2_merge
    from orderlake.plans.common import JobContext
    from orderlake.plans.customers import (FIRST_LOAD_AT, SECOND_LOAD_AT, TRACKED, merge_load,
                                           two_load_batches)
    ctx = JobContext.create(spark, sf001, str(tmp_path / "lake"))
    first, second = two_load_batches(ctx, FIRST_LOAD_AT, SECOND_LOAD_AT)
    history = merge_load(ctx, first, FIRST_LOAD_AT)
    merged = scd2_merge(history, second, "customer_id", TRACKED, ts_literal(SECOND_LOAD_AT),
                        small_batch=True)
    merged.collect()  # runs this Dataset's own plan, so its adaptive plan is final
    plan = executed(merged)
    assert "isFinalPlan=true" in plan
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in final and "FullOuter" not in final


def test_fact_resolves_customers_on_orders_before_meeting_lines(spark, sf001):
    from orderlake.plans.common import JobContext
    from orderlake.plans.gold import GoldFrames
    fact = GoldFrames(JobContext.create(spark, sf001)).fact_sales()
    lines = fact._jdf.queryExecution().optimizedPlan().toString().split("\n")

    def depth(marker):
        row = next(l for l in lines if marker in l)
        return len(row) - len(row.lstrip(" :+-"))

    # the customer join sits inside the order side of the line join, i.e. deeper in the tree
    assert depth("Join LeftOuter, (customer_id#") > depth("Join Inner, (order_id#")


def test_hot_customers_and_products_can_be_split_in_the_fact(spark, sf001):
    """Adaptive execution splits a key only if both sides of its join come straight from a shuffle."""
    import re
    from orderlake.plans.common import JobContext
    from orderlake.plans.gold import GoldFrames
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = executed(GoldFrames(JobContext.create(spark, sf001)).fact_sales())
    finally:
        spark.conf.set(setting, before)
    lines = [re.sub(r"^[\s:+*-]*(\(\d+\) )?", "", line) for line in plan.split("\n")]
    for key in ("customer_id", "product_id"):
        sorts = [i for i, line in enumerate(lines) if re.match(rf"Sort \[{key}#\d+L ASC NULLS FIRST\]", line)]
        assert len(sorts) == 2 and all(lines[i + 1].startswith("Exchange") for i in sorts)
