"""The whole run: stages in order, a rerun lands nothing new, a failure skips later stages."""

from pyspark.sql import functions as F

from orderlake.plans import ops, warehouse
from orderlake.sources.feeds import FEEDS
from orderlake.sources.lake import Lake


def stages(df):
    return {r.stage: r for r in df.collect()}


def test_run_builds_every_layer_and_rerun_adds_nothing(spark, sf0001, lake_root):
    first = stages(warehouse.warehouse_run(spark, sf0001, lake_root))
    assert [first[s].status for s in ("bronze", "silver", "quality_silver", "gold",
                                      "quality_gold")] == ["SUCCESS"] * 5
    lake = Lake(spark, lake_root)
    for table in ("dim_customer", "dim_product", "dim_store", "fact_sales", "agg_monthly_kpis",
                  "cohort_analysis", "customer_segments"):
        assert lake.read_snapshot("gold", table) is not None
    orders_before = lake.read_snapshot("silver", "silver_sales_orders").count()
    history = lake.read_snapshot("silver", "silver_customers")
    assert history.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("c")) \
        .where("c <> 1").count() == 0

    second = stages(warehouse.warehouse_run(spark, sf0001, lake_root))
    assert second["bronze"].rows == 0
    assert lake.read_snapshot("silver", "silver_sales_orders").count() == orders_before
    log = lake.read("meta", "data_quality_log")
    assert log.select("run_id", "layer").distinct().count() == 4
    ledger = ops.run_ledger(spark, sf0001, lake_root).collect()
    assert len(ledger) == 10 and all(r.status == "SUCCESS" and r.completed_at for r in ledger)


def test_a_failing_stage_skips_the_later_ones(spark, sf0001, tmp_path):
    source = tmp_path / "source"
    for feed in FEEDS:
        df = spark.read.parquet(f"{sf0001}/{feed.name}.parquet")
        if feed.name == "crm_customers":
            df = df.drop("email")
        df.write.parquet(str(source / f"{feed.name}.parquet"))
    for name in ("load_marks", "quality_rules"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(source / f"{name}.parquet"))
    report = stages(warehouse.warehouse_run(spark, str(source), str(tmp_path / "lake")))
    assert report["bronze"].status == "FAILED" and "email" in report["bronze"].message
    ledger = ops.run_ledger(spark, str(source), str(tmp_path / "lake")).collect()
    assert [(r.pipeline_name, r.status) for r in ledger] == [("bronze", "FAILED")]
    errors = ops.recent_errors(spark, str(source), lake_root=str(tmp_path / "lake")).collect()
    assert [r.run_id for r in errors] == [ledger[0].run_id]
    assert all(report[s].status == "SKIPPED" for s in ("silver", "quality_silver", "gold",
                                                       "quality_gold"))


def _source(spark, sf0001, folder, change=None):
    """A copy of the source tables, with ``change`` applied to each feed's rows."""
    for feed in FEEDS:
        df = spark.read.parquet(f"{sf0001}/{feed.name}.parquet")
        (change(feed, df) if change else df).write.parquet(f"{folder}/{feed.name}.parquet")
    for name in ("load_marks", "quality_rules"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _silver(spark, root):
    from orderlake.plans.common import JobContext
    stored = warehouse.stored_silver(JobContext.create(spark, "", root))
    return {name: sorted(str(r) for r in df.drop("_run_id", "_silver_created_at", "valid_from", "customer_sk")
                         .select(*sorted(set(df.columns) & {"line_id", "quantity", "order_id", "status", "product_id",
                                                            "unit_price", "customer_id", "city"})).collect())
            for name, df in stored.items()}


def test_rows_of_a_failed_run_reach_silver_later(spark, sf0001, tmp_path, monkeypatch):
    def fail(ctx):
        raise OSError("made-up failure")

    root = str(tmp_path / "lake")
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "silver_stage", fail)
        assert stages(warehouse.warehouse_run(spark, sf0001, root))["silver"].status == "FAILED"
    assert stages(warehouse.warehouse_run(spark, sf0001, root))["gold"].status == "SUCCESS"
    warehouse.warehouse_run(spark, sf0001, str(tmp_path / "clean"))
    assert _silver(spark, root) == _silver(spark, str(tmp_path / "clean"))
    version = Lake(spark, root).current_version("silver", "silver_sales_orders")
    warehouse.warehouse_run(spark, sf0001, root)
    assert Lake(spark, root).current_version("silver", "silver_sales_orders") == version


def test_a_voided_line_leaves_silver(spark, sf0001, tmp_path):
    from orderlake.plans import silver
    from orderlake.sources.feeds import ORDER_LINES
    lines = silver.silver_order_lines(spark, sf0001)
    line = lines.agg(F.min("line_id")).first()[0]

    def void(feed, df):
        if feed is not ORDER_LINES:
            return df
        later = {c: F.col(c) + F.expr("interval 400 days") for c in ("last_modified", "landed_at")}
        newest = df.where(F.col("line_id") == line).orderBy(F.desc("last_modified")).limit(1)
        return df.unionByName(newest.withColumns({**later, "quantity": F.lit(0)}))

    changed = _source(spark, sf0001, tmp_path / "source", void)
    root = str(tmp_path / "lake")
    silver.silver_order_lines(spark, sf0001, root)
    found = silver.silver_order_lines(spark, changed, root)
    assert found.count() == lines.count() - 1 and found.where(F.col("line_id") == line).count() == 0


def test_dashboard_views_read_stored_gold(spark, sf0001, lake_root):
    from orderlake.plans import gold
    built = [tuple(r) for r in gold.headline_kpis(spark, sf0001).collect()]
    gold.gold_monthly_kpis(spark, sf0001, lake_root)
    gold.gold_customer_segments(spark, sf0001, lake_root)
    stored = gold.headline_kpis(spark, sf0001, lake_root)
    assert [tuple(r) for r in stored.collect()] == built
    assert all("/gold/agg_monthly_kpis/" in f for f in stored.inputFiles())
    assert all("/gold/customer_segments/" in f for f in gold.customer_scores(spark, sf0001, lake_root).inputFiles())
    assert ops.dashboard_overview(spark, sf0001, lake_root).collect() == ops.dashboard_overview(spark, sf0001).collect()


def test_an_older_feed_does_not_replace_newer_silver_rows(spark, sf0001, lake_root, tmp_path):
    from orderlake.plans import silver
    newest = silver.silver_orders(spark, sf0001, lake_root).collect()
    old = _source(spark, sf0001, tmp_path / "old", lambda feed, df: df.where("landed_at < '2025-06-01'"))
    assert sorted(map(str, silver.silver_orders(spark, old, lake_root).collect())) == sorted(map(str, newest))
