"""Recency, frequency and monetary (RFM) scoring and segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import date_literal
from orderlake.operators.frames import attach_one_row
from orderlake.operators.kpis import FULFILLED, with_status
from orderlake.operators.stats import approx_quantiles

# Score thresholds: score 4, 3, 2 at these bounds, else 1. Recency is "at most" (days),
# frequency and monetary are "at least".
RECENCY_DAYS = (30, 60, 90)
FREQUENCY_ORDERS = (5, 3, 2)
MONETARY_SPEND = (2000, 1000, 300)

SEGMENT_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                   "m_score", "rfm_score", "segment"]


def rfm_metrics(orders: DataFrame, as_of: date | datetime | str,
                fulfilled: Sequence[str] = FULFILLED) -> DataFrame:
    """Per customer with fulfilled orders: days since the latest, order count and spend."""
    return (with_status(orders, fulfilled).groupBy("customer_id")
            .agg(F.max("order_date").alias("_last"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum("total_amount").alias("monetary"))
            .withColumn("recency_days",
                        F.datediff(date_literal(as_of), F.to_date("_last")).cast("int"))
            .drop("_last"))


def _score(value: Column, bounds: Sequence, at_most: bool) -> Column:
    expr = None
    for score, bound in zip((4, 3, 2), bounds):
        cond = value <= bound if at_most else value >= bound
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.otherwise(1)


def segment_label(r: Column, f: Column, m: Column) -> Column:
    """First matching rule wins; ``Need Attention`` catches the rest."""
    return (F.when((r >= 3) & (f >= 3) & (m >= 3), "Champions")
            .when((r >= 3) & (f >= 2), "Loyal Customers")
            .when((r >= 3) & (f == 1), "Promising")
            .when((r == 2) & (f >= 2), "At Risk")
            .otherwise("Need Attention"))


def _with_segment(scored: DataFrame) -> DataFrame:
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.withColumns({
        "rfm_score": (r * 100 + f * 10 + m).cast("int"),
        "segment": segment_label(r, f, m),
    })


def rfm_segments(metrics: DataFrame) -> DataFrame:
    """Fixed-threshold scores, the combined score and the segment label."""
    scored = metrics.withColumns({
        "r_score": _score(F.col("recency_days"), RECENCY_DAYS, at_most=True).cast("int"),
        "f_score": _score(F.col("frequency"), FREQUENCY_ORDERS, at_most=False).cast("int"),
        "m_score": _score(F.col("monetary"), MONETARY_SPEND, at_most=False).cast("int"),
    })
    return _with_segment(scored).select(*SEGMENT_COLUMNS)


def rfm_quantile_scores(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Scores by quartiles of the customer population instead of fixed thresholds.

    Quartile boundaries come from one sketch aggregate (rank error at most n / accuracy),
    broadcast as a one-row table. Frequency and spend score 1 at or below q1 up to 4 above q3;
    recency is reversed. A NULL spend scores 1.
    """
    q = [0.25, 0.5, 0.75]
    bounds = metrics.agg(
        approx_quantiles(metrics, "recency_days", q, accuracy).alias("qr"),
        approx_quantiles(metrics, "frequency", q, accuracy).alias("qf"),
        approx_quantiles(metrics, "monetary", q, accuracy).alias("qm"))

    def up(value: str, qs: str) -> Column:
        v = F.col(value)
        return (F.when(v <= F.col(qs)[0], 1).when(v <= F.col(qs)[1], 2)
                .when(v <= F.col(qs)[2], 3).when(v.isNotNull(), 4).otherwise(1))

    def down(value: str, qs: str) -> Column:
        v = F.col(value)
        return (F.when(v <= F.col(qs)[0], 4).when(v <= F.col(qs)[1], 3)
                .when(v <= F.col(qs)[2], 2).otherwise(1))

    scored = attach_one_row(metrics, bounds).withColumns({
        "r_score": down("recency_days", "qr").cast("int"),
        "f_score": up("frequency", "qf").cast("int"),
        "m_score": up("monetary", "qm").cast("int"),
    })
    return _with_segment(scored).select("customer_id", "r_score", "f_score", "m_score",
                                        "rfm_score", "segment")


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Per segment: customers, mean spend and frequency (2 places), mean recency (1 place)."""
    return (segments.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.round(F.avg("monetary"), 2).cast("double").alias("avg_monetary"),
                 F.round(_exact_mean("frequency"), 2).cast("double").alias("avg_frequency"),
                 F.round(_exact_mean("recency_days"), 1).cast("double").alias("avg_recency")))


def _exact_mean(c: str) -> Column:
    """Mean of an integer column as a decimal, so that rounding sees the exact quotient."""
    return F.try_divide(F.sum(c).cast("decimal(38,0)").cast("decimal(38,12)"), F.count(c))


def customer_scores(segments: DataFrame) -> DataFrame:
    """Per-customer listing with spend rounded to cents as a double."""
    return segments.select("customer_id", "recency_days", "frequency",
                           F.round("monetary", 2).cast("double").alias("monetary"),
                           "r_score", "f_score", "m_score", "rfm_score", "segment")
