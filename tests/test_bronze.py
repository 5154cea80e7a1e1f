"""Incremental landing, marks, schema checks and compaction."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.plans import bronze
from orderlake.sources.feeds import FEEDS
from orderlake.sources.lake import Lake, list_children
from orderlake.sources.schema import SchemaValidationError


def test_ingest_lands_changes_after_marks_then_resumes(spark, sf0001, lake_root):
    first = {r.table_name: r for r in bronze.bronze_ingest(spark, sf0001, lake_root).collect()}
    assert set(first) == {f.name for f in FEEDS}
    lake = Lake(spark, lake_root)
    marks = spark.read.parquet(f"{sf0001}/load_marks.parquet")
    for feed in FEEDS:
        mark = (marks.where(F.col("table_name") == feed.name)
                .orderBy(F.col("updated_at").desc(), F.col("last_watermark").desc())
                .first())
        mark_value = mark.last_watermark if mark else None
        source = spark.read.parquet(f"{sf0001}/{feed.name}.parquet")
        expected = source.where(F.col(feed.change_column) > F.lit(mark_value)).count()
        row = first[feed.name]
        assert row.rows_extracted == expected
        assert row.previous_watermark == mark_value
        if expected:
            landed = lake.read("bronze", feed.name)
            assert landed.count() == expected
            assert {"_extracted_at", "_source_table", "_source_system", "_run_id", "_year",
                    "_month"} <= set(landed.columns)
            assert row.new_watermark == landed.agg(F.max(feed.change_column)).first()[0]
            assert row.status == "SUCCESS"
            assert any(name.startswith("_year=") for name in
                       list_children(spark, lake.path("bronze", feed.name)))
        else:
            assert row.status == "SKIPPED" and row.new_watermark == row.previous_watermark
            assert not lake.has_table("bronze", feed.name)

    second = {r.table_name: r for r in bronze.bronze_ingest(spark, sf0001, lake_root).collect()}
    for name, row in second.items():
        assert row.rows_extracted == 0 and row.status == "SKIPPED"
        assert row.previous_watermark == first[name].new_watermark


def test_missing_required_column_fails_before_anything_is_written(spark, sf0001, tmp_path):
    source = tmp_path / "source"
    for feed in FEEDS:
        df = spark.read.parquet(f"{sf0001}/{feed.name}.parquet")
        if feed.name == "order_lines":
            df = df.drop("quantity")
        df.write.parquet(str(source / f"{feed.name}.parquet"))
    spark.read.parquet(f"{sf0001}/load_marks.parquet").write.parquet(str(source / "load_marks.parquet"))
    lake_root = str(tmp_path / "lake")
    with pytest.raises(SchemaValidationError):
        bronze.bronze_ingest(spark, str(source), lake_root)
    assert not os.path.exists(os.path.join(lake_root, "bronze"))
    log = {r.table_name: r for r in bronze.schema_validation_log(spark, str(source), lake_root).collect()}
    assert log["order_lines"].status == "FAIL" and log["order_lines"].missing_columns == ["quantity"]
    assert log["crm_customers"].status == "PASS"


def test_compaction_keeps_every_row_and_writes_one_file_per_month(spark, sf0001, lake_root):
    out = bronze.compact_bronze_files(spark, sf0001, lake_root)
    source = (spark.read.parquet(f"{sf0001}/order_lines.parquet")
              .withColumns({"_year": F.year("landed_at"), "_month": F.month("landed_at")}))
    assert out.count() == source.count()
    assert out.exceptAll(source.select(*out.columns)).count() == 0
    assert source.select(*out.columns).exceptAll(out).count() == 0
    version = Lake(spark, lake_root).current_version("bronze", "order_lines_compacted")
    root = os.path.join(lake_root, "bronze", "order_lines_compacted", f"v{version:08d}")
    for year_dir in os.listdir(root):
        if not year_dir.startswith("_year="):
            continue
        for month_dir in os.listdir(os.path.join(root, year_dir)):
            files = [f for f in os.listdir(os.path.join(root, year_dir, month_dir))
                     if f.endswith(".parquet")]
            assert len(files) == 1


def test_compaction_splits_a_month_larger_than_the_target(spark, sf0001, lake_root):
    out = bronze.compact_bronze_files(spark, sf0001, lake_root, target_bytes=2_000)
    source = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    assert out.count() == source.count()
    version = Lake(spark, lake_root).current_version("bronze", "order_lines_compacted")
    root = os.path.join(lake_root, "bronze", "order_lines_compacted", f"v{version:08d}")
    counts = [len([f for f in files if f.endswith(".parquet")])
              for _, _, files in os.walk(root) if files]
    assert max(counts) > 1


def test_an_uncommitted_version_is_never_read_or_reused(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.write_snapshot(spark.createDataFrame([(1,)], "x int"), "silver", "t")
    # a write that died before committing leaves a folder without the commit marker
    os.makedirs(os.path.join(lake.path("silver", "t"), "v00000002"))
    assert lake.current_version("silver", "t") == 1
    assert [r.x for r in lake.read_snapshot("silver", "t").collect()] == [1]
    lake.write_snapshot(spark.createDataFrame([(2,)], "x int"), "silver", "t")
    assert lake.current_version("silver", "t") == 3
    assert [r.x for r in lake.read_snapshot("silver", "t").collect()] == [2]


def test_compacting_again_adds_no_row(spark, sf0001, lake_root):
    first = bronze.compact_bronze_files(spark, sf0001, lake_root).count()
    again = bronze.compact_bronze_files(spark, sf0001, lake_root)
    assert again.count() == first == spark.read.parquet(f"{sf0001}/order_lines.parquet").count()


def test_a_backdated_ingest_lands_its_rows_once(spark, sf0001, lake_root):
    day = datetime(2025, 12, 3)
    first = bronze.bronze_ingest(spark, sf0001, lake_root, extracted_at=day).agg(F.sum("rows_extracted")).first()[0]
    again = bronze.bronze_ingest(spark, sf0001, lake_root, extracted_at=day).agg(F.sum("rows_extracted")).first()[0]
    assert first > 0 and again == 0
