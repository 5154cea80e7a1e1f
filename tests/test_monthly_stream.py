"""Streamed monthly sales against the batch figures, for any order and split of the rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions import sortable_text
from orderlake.plans import gold
from orderlake.streaming.monthly import stream_monthly_sales

COLUMNS = ["order_year", "order_month", "total_orders", "total_revenue", "unique_customers", "avg_order_value"]


def rows_of(df):
    return sorted((tuple(r)[:5] + (None if r.avg_order_value is None else round(r.avg_order_value, 6),)
                   for r in df.select(*COLUMNS).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_split_equals_the_batch_figures(spark, data_root, tmp_path, folder):
    source, lake_root = tmp_path / "source", str(tmp_path / "lake")
    rows = spark.read.parquet(f"{data_root}/{folder}/order_headers.parquet")
    target = str(source / "order_headers.parquet")
    # The newest rows arrive first, and some files again in a later run.
    late = rows.repartitionByRange(3, F.col("landed_at").desc()).sortWithinPartitions("order_id")
    late.write.parquet(target)
    stream_monthly_sales(spark, str(source), lake_root, max_files_per_trigger=1)
    rows.where("order_id % 3 = 0").coalesce(1).write.mode("append").parquet(target)
    streamed = stream_monthly_sales(spark, str(source), lake_root, max_files_per_trigger=1)
    expected = rows_of(gold.gold_monthly_kpis(spark, f"{data_root}/{folder}"))
    assert rows_of(streamed) == expected
    assert rows_of(stream_monthly_sales(spark, str(source), lake_root)) == expected


def test_an_order_that_moves_or_leaves_takes_its_sales_along(spark, data_root, tmp_path):
    template = spark.read.parquet(f"{data_root}/sf0.001/order_headers.parquet").limit(1)

    def land(day, status, month, amount):
        (template.withColumns({"order_id": F.lit(1).cast("bigint"), "status": F.lit(status),
                               "last_modified": F.lit(datetime(2025, 6, day)).cast("timestamp_ntz"),
                               "order_date": F.lit(datetime(2025, month, 1)).cast("timestamp_ntz"),
                               "total_amount": F.lit(Decimal(amount)).cast("decimal(12,2)")})
         .write.mode("append").parquet(f"{tmp_path}/source/order_headers.parquet"))
        found = stream_monthly_sales(spark, f"{tmp_path}/source", str(tmp_path / "lake"))
        return [(r.order_month, r.total_orders, float(r.total_revenue)) for r in found.collect()]

    assert land(5, "Shipped", 3, "10") == [(3, 1, 10.0)]
    assert land(4, "Delivered", 2, "99") == [(3, 1, 10.0)]  # older than what is known
    assert land(6, "Delivered", 4, "12.5") == [(4, 1, 12.5)]
    assert land(7, "Cancelled", 4, "12.5") == []


def test_sortable_text_sorts_like_its_columns(spark):
    rows = [(a, b, c, d) for a in (None, "", "a", "a\x01", "é") for b in (None, -10**12, -1, 0, 7)
            for c in (None, Decimal("-2.5"), Decimal("0.25")) for d in (None, datetime(1960, 1, 1), datetime(2025, 1, 1, 0, 0, 1))]
    df = spark.createDataFrame(rows, "a string, b bigint, c decimal(12,2), d timestamp_ntz")
    found = df.withColumn("key", sortable_text(df, df.columns)).collect()
    by_text = [tuple(r)[:4] for r in sorted(found, key=lambda r: r.key)]
    assert by_text == sorted(rows, key=lambda r: [(v is not None, v) if v is not None else (False,) for v in r])


def test_a_batch_stopped_between_its_two_writes_counts_once(spark, data_root, tmp_path, monkeypatch):
    from orderlake.plans.parts import ChangeParts
    whole, lake_root, source = ChangeParts.add, str(tmp_path / "lake"), f"{data_root}/sf0.001"

    def stopped(self, *args):
        if self.table == "order_versions":
            raise RuntimeError("stopped for the test")
        return whole(self, *args)

    with monkeypatch.context() as patched:
        patched.setattr(ChangeParts, "add", stopped)
        with pytest.raises(Exception, match="stopped for the test"):
            stream_monthly_sales(spark, source, lake_root)
    assert rows_of(stream_monthly_sales(spark, source, lake_root)) == rows_of(gold.gold_monthly_kpis(spark, source))
