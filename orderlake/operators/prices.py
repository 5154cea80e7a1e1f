"""Price changes and the sales around them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import ts_literal
from orderlake.operators.dedup import latest_per_key

MEASURES = {"units": ("quantity", "bigint"), "revenue": ("revenue", "decimal(32,2)"),
            "gross_profit": ("gross_profit", "decimal(34,2)")}


def price_changes(catalog: DataFrame) -> DataFrame:
    """Rows of the product feed whose positive price differs from the one before: product_id, changed_at,
    old_price, new_price. Of rows with the same change time the last landed counts."""
    priced = catalog.where("unit_price > 0").select("product_id", "last_modified", "landed_at", "unit_price")
    history = latest_per_key(priced, ["product_id", "last_modified"], ["landed_at"])
    before = F.lag("unit_price").over(Window.partitionBy("product_id").orderBy("last_modified"))
    return (history.withColumn("old_price", before).where("old_price != unit_price")
            .select("product_id", F.col("last_modified").alias("changed_at"), "old_price",
                    F.col("unit_price").alias("new_price")))


def sales_around(changes: DataFrame, sales: DataFrame, days: int, until: datetime) -> DataFrame:
    """Each of ``changes`` with the product's sums over the ``days`` before and after it, 0 without sales.

    Sales meet only the changes of their own stretch of time: a stretch is ``days`` long, so a
    change reaches at most three of them, and a product's sales spread over many keys. ``changes`` is read twice.
    """
    span = F.expr(f"INTERVAL {days} DAYS")
    stretch = lambda time: F.floor(F.unix_date(time.cast("date")) / F.lit(days))
    at, date = F.col("changed_at"), F.col("order_date")
    near = changes.select("product_id", "changed_at", F.explode(F.sequence(stretch(at - span), stretch(at + span)))
                          .alias("_stretch"))
    dated = sales.select("product_id", "order_date", *[c for c, _ in MEASURES.values()], stretch(date).alias("_stretch"))
    sides = {"before": date < at, "after": date >= at}
    sums = (dated.join(near, ["product_id", "_stretch"]).where((date >= at - span) & (date < at + span))
            .groupBy("product_id", "changed_at")
            .agg(*[F.sum(F.when(side, F.col(column))).alias(f"{name}_{label}")
                   for name, (column, _) in MEASURES.items() for label, side in sides.items()]))
    return (changes.join(sums, ["product_id", "changed_at"], "left")
            .select("product_id", "changed_at", "old_price", "new_price",
                    *[F.coalesce(f"{name}_{label}", F.lit(0)).cast(kind).alias(f"{name}_{label}")
                      for name, (_, kind) in MEASURES.items() for label in sides],
                    F.greatest(F.lit(0), F.least(F.lit(days), F.timestamp_diff("DAY", at, ts_literal(until))))
                    .cast("int").alias("days_after")))
