"""Erasure: no file of the lake keeps an erased value, audit rows expire, and a second run changes nothing."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.plans import erasure, warehouse
from orderlake.plans.common import JobContext


def values_in_files(folder: str, column: str) -> set:
    found = set()
    for path in Path(folder).rglob("*.parquet"):
        if path.is_file() and column in (table := pq.ParquetFile(path).read()).column_names:
            found |= set(table[column].to_pylist())
    return found - {None}


def key(rows):
    return sorted(map(str, rows))


def test_erased_values_are_in_no_file(spark, sf0001, lake_root):
    result = erasure.customer_erasure(spark, sf0001, lake_root)
    rows = result.collect()
    gone = {r.customer_id for r in rows if r.email is None and r.first_name is None}
    feed = spark.read.parquet(f"{sf0001}/crm_customers.parquet").withColumn("email", F.lower(F.trim("email")))
    erased = {r.email for r in feed.where(F.col("customer_id").isin(*gone)).collect()} - {None}
    others = {r.email for r in feed.where(~F.col("customer_id").isin(*gone)).collect()}
    assert gone and erased - others and not (erased - others) & values_in_files(lake_root, "email")
    assert others & values_in_files(lake_root, "email")
    assert not any(r.is_current for r in rows if r.customer_id in gone)

    ctx = JobContext.create(spark, sf0001, lake_root)
    assert {r.customer_id for r in erasure.audit_rows(ctx).collect()} == gone
    version = ctx.lake.current_version("silver", "silver_customers")
    assert key(erasure.customer_erasure(spark, sf0001, lake_root).collect()) == key(rows)
    assert ctx.lake.current_version("silver", "silver_customers") == version
    later = datetime.now() + timedelta(days=91)
    erasure.customer_erasure(spark, sf0001, lake_root, now=later)
    assert erasure.audit_rows(ctx).count() == 0


def test_a_kept_lake_is_erased_and_its_old_states_are_named(spark, sf0001, lake_root):
    warehouse.warehouse_run(spark, sf0001, lake_root)
    ctx = JobContext.create(spark, sf0001, lake_root)
    before = ctx.lake.snapshot_path("silver", "silver_customers")
    rows = erasure.customer_erasure(spark, sf0001, lake_root).collect()
    inactive = {r.customer_id for r in spark.read.parquet(before).where("is_current and not is_active").collect()}
    assert inactive == {r.customer_id for r in rows if r.first_name is None} and len(rows) > len(inactive)
    assert before in erasure.earlier_states(ctx)
