"""Order statistics that stay distributed.

An exact median through ``percentile_disc`` or a global ``Window.orderBy`` funnels every value
through one task. ``lower_median`` instead narrows the search with an approximate quantile
sketch (merged from per-partition partial aggregates), counts the values below the bracket in
the same grouped aggregate that counts each distinct value inside the bracket, and ranks only
that small set. The bracket holds about ``6 / accuracy`` of the values, so the ranked set is
tiny next to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.frames import attach_one_row

# Rank accuracy of the sketch: its rank error is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 100_000


def lower_median(values: DataFrame, column: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """One row ``(n, median)``: the ``ceil(n/2)``-th smallest non-NULL value, exactly.

    ``median`` is NULL when there are no values.
    """
    return kth_smallest(values, column, lambda n: F.ceil(n / F.lit(2)), 0.5, accuracy)


def kth_smallest(values: DataFrame, column: str, k_of_n, fraction: float,
                 accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """One row ``(n, median)`` holding the exact ``k_of_n(n)``-th smallest non-NULL value.

    ``fraction`` is where ``k`` lies in ``[0, 1]``; it centres the bracket. Two passes over the
    values: one sketch aggregate, then one grouped aggregate that counts the values below the
    bracket and counts each distinct value inside it.
    """
    v = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    margin = 3.0 / accuracy
    lo_p, hi_p = max(0.0, fraction - margin), min(1.0, fraction + margin)
    sketch = v.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.array(F.lit(lo_p), F.lit(hi_p)), accuracy).alias("b"),
        F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    # Widen to the extremes when the bracket touches an end, so the k-th value is always inside.
    bounds = sketch.select(
        "n",
        (F.col("vmin") if lo_p == 0.0 else F.col("b")[0]).alias("lo"),
        (F.col("vmax") if hi_p == 1.0 else F.col("b")[1]).alias("hi"),
        k_of_n(F.col("n")).cast("bigint").alias("k"))
    side = (F.when(F.col("v") < F.col("lo"), -1).when(F.col("v") > F.col("hi"), 1).otherwise(0))
    grouped = (attach_one_row(v, bounds)
               .groupBy(side.alias("side"), F.when(side == 0, F.col("v")).alias("value"))
               .agg(F.count(F.lit(1)).alias("c"), F.first("k").alias("k")))
    # Below-bracket count plus the in-bracket values: a small set, ranked in one partition.
    running = Window.orderBy("side", "value").rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
    ranked = (grouped.where(F.col("side") <= 0)
              .withColumn("upto", F.sum("c").over(running)))
    picked = (ranked.where((F.col("side") == 0) & (F.col("upto") >= F.col("k")))
              .agg(F.min("value").alias("median")))
    return attach_one_row(bounds.select("n"), picked)


def approx_quantiles(values: DataFrame, column: str, fractions: list[float],
                     accuracy: int = 10_000) -> Column:
    """An aggregate expression for approximate quantiles (rank error at most n / accuracy)."""
    return F.percentile_approx(column, F.array(*[F.lit(f) for f in fractions]), accuracy)
