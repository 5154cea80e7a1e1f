"""Streaming jobs against their batch equivalents, across restarts."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators.cleanse import CUSTOMER_COLUMNS
from orderlake.plans import silver
from orderlake.plans.parts import ChangeParts
from orderlake.sources.lake import Lake
from orderlake.streaming import feeds as streams


def landed_in_files(spark, sf_dir, tmp_path, table, files):
    """A source folder where the table is split into several files in landing order."""
    source = tmp_path / "source"
    (spark.read.parquet(f"{sf_dir}/{table}.parquet")
     .repartitionByRange(files, "landed_at")
     .write.parquet(str(source / f"{table}.parquet")))
    return str(source)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_upsert_equals_batch_rebuild_and_restart_changes_nothing(spark, sf0001, tmp_path):
    source = landed_in_files(spark, sf0001, tmp_path, "order_headers", 4)
    lake_root = str(tmp_path / "lake")
    streamed = streams.stream_upsert_orders(spark, source, lake_root, max_files_per_trigger=1)
    batch = silver.silver_orders(spark, source, str(tmp_path / "batch"))
    assert multiset(streamed) == multiset(batch)
    again = streams.stream_upsert_orders(spark, source, lake_root, max_files_per_trigger=1)
    assert multiset(again) == multiset(batch)


def test_stream_ingest_lands_each_row_once_across_restarts(spark, sf0001, tmp_path):
    source = landed_in_files(spark, sf0001, tmp_path, "order_headers", 3)
    lake_root = str(tmp_path / "lake")
    first = streams.stream_ingest_orders(spark, source, lake_root, max_files_per_trigger=1)
    original = spark.read.parquet(f"{sf0001}/order_headers.parquet")
    assert first.count() == original.count()
    assert first.drop("_source_table", "_extracted_at").exceptAll(original).count() == 0
    assert first.where(F.col("_source_table") != "order_headers").count() == 0
    # restart with nothing new: nothing is added
    assert streams.stream_ingest_orders(spark, source, lake_root).count() == original.count()
    # a newly landed file is picked up once
    extra = original.limit(7)
    extra.write.mode("append").parquet(f"{source}/order_headers.parquet")
    after = streams.stream_ingest_orders(spark, source, lake_root)
    assert after.count() == original.count() + 7


def test_stream_scd2_current_rows_are_the_newest_versions(spark, sf0001, tmp_path):
    source = landed_in_files(spark, sf0001, tmp_path, "crm_customers", 3)
    history = streams.stream_scd2_customers(spark, source, str(tmp_path / "lake"),
                                            max_files_per_trigger=1)
    current = history.where("is_current").select(*CUSTOMER_COLUMNS)
    cleaned = silver.customers_cleaned(spark, source)
    assert multiset(current) == multiset(cleaned)
    per_key = history.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("c"))
    assert per_key.where("c <> 1").count() == 0


def test_stream_upsert_equals_batch_on_rows_with_nulls_and_repeats(spark, data_root, tmp_path):
    source = landed_in_files(spark, f"{data_root}/odd", tmp_path, "order_headers", 5)
    streamed = streams.stream_upsert_orders(spark, source, str(tmp_path / "lake"),
                                            max_files_per_trigger=1)
    batch = silver.silver_orders(spark, source, str(tmp_path / "batch"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_ingest_feeds_lands_every_feed_once(spark, sf0001, tmp_path):
    lake_root = str(tmp_path / "lake")
    first = {r.table_name: r for r in streams.stream_ingest_feeds(spark, sf0001, lake_root).collect()}
    again = {r.table_name: r for r in streams.stream_ingest_feeds(spark, sf0001, lake_root).collect()}
    for name, row in first.items():
        source = spark.read.parquet(f"{sf0001}/{name}.parquet")
        assert row.rows_landed == source.count()
        assert again[name].rows_landed == row.rows_landed


def test_stream_scd2_history_does_not_depend_on_the_batches(spark, sf0001, tmp_path):
    columns = [*CUSTOMER_COLUMNS, "effective_start_date", "effective_end_date", "is_current", "scd_version"]
    whole = streams.stream_scd2_customers(spark, sf0001, str(tmp_path / "whole")).select(*columns)
    assert whole.agg(F.max("scd_version")).first()[0] > 1
    source = tmp_path / "late"  # newest changes first, so that nearly every later row is late
    rows = spark.read.parquet(f"{sf0001}/crm_customers.parquet")
    middle = rows.agg(F.percentile_approx("last_modified", 0.5)).first()[0]
    target, parts = str(source / "crm_customers.parquet"), str(tmp_path / "lake")
    for part in (rows.where(F.col("last_modified") > middle), rows.where(F.col("last_modified") <= middle)):
        part.coalesce(1).write.mode("append").parquet(target)
        split = streams.stream_scd2_customers(spark, str(source), parts).select(*columns)
    assert multiset(split) == multiset(whole)


@pytest.mark.parametrize("step", ["add", "fold"])
def test_a_run_stopped_part_way_loses_nothing(spark, sf0001, tmp_path, monkeypatch, step):
    source = landed_in_files(spark, sf0001, tmp_path, "order_headers", 4)
    lake_root = str(tmp_path / "lake")
    whole, calls = getattr(ChangeParts, step), []

    def stopped(self, *args):
        calls.append(args)
        if len(calls) == (3 if step == "add" else 1):
            raise RuntimeError("stopped for the test")
        return whole(self, *args)

    with monkeypatch.context() as patched:
        patched.setattr(ChangeParts, step, stopped)
        with pytest.raises(Exception, match="stopped for the test"):
            streams.stream_upsert_orders(spark, source, lake_root, max_files_per_trigger=1)
    lake = Lake(spark, lake_root)
    assert lake.current_version("silver", "silver_sales_orders") is None
    streamed = streams.stream_upsert_orders(spark, source, lake_root, max_files_per_trigger=1)
    assert multiset(streamed) == multiset(silver.silver_orders(spark, source, str(tmp_path / "batch")))
    assert lake.current_version("silver", "silver_sales_orders") == 1  # four files, one write


def test_pending_parts_are_merged_on_reading(spark, sf0001, lake_root):
    from orderlake.plans.common import JobContext
    parts = ChangeParts(JobContext.create(spark, sf0001, lake_root), "silver", "t")
    frame = lambda *rows: spark.createDataFrame(rows, "id int, v int, at int")
    assert parts.read(["id"], ["at"]) is None
    parts.add(0, frame((1, 1, 1), (2, 1, 1)), "id")
    parts.fold(parts.read(["id"], ["at"]), parts.pending())
    parts.add(1, frame((1, 2, 2), (3, 1, 1)), "id")
    parts.add(1, frame((9, 9, 9)), "id")  # a replayed batch is not stored again
    parts.add(2, frame((1, 0, 0)), "id")  # an older version changes nothing
    assert multiset(parts.read(["id"], ["at"])) == [(1, 2, 2), (2, 1, 1), (3, 1, 1)]
    assert len(parts.pending()) == 2
