"""Churn: how likely a customer is to place no order in the coming quarter.

A logistic model is learned one quarter back, where the following quarter is already known, and applied
to the same features now. Spark fits it with sums of gradients over all customers, so no customer's rows
leave the executors.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import ts_literal

RECENT_DAYS = (30, 90, 180)
FEATURES = ["since_last", "since_first", "orders", "spend", "mean_gap", *[f"orders_{days}" for days in RECENT_DAYS]]


def features_at(orders: DataFrame, cutoff: datetime, until: datetime) -> DataFrame:
    """One row per customer with an order before ``cutoff``: what was known then, and ``churned``, which is
    true if no order followed before ``until``.

    ``orders`` has customer_id, order_date and total_amount. Everything is one aggregation per customer.
    """
    at, date = ts_literal(cutoff), F.col("order_date")
    earlier = date < at
    known = lambda value: F.when(earlier, value)
    days = F.datediff(at.cast("date"), date.cast("date"))
    recent = [F.count_if(earlier & (date >= ts_literal(cutoff - timedelta(days=n)))).alias(f"_{n}") for n in RECENT_DAYS]
    found = (orders.groupBy("customer_id").agg(
        F.min(known(days)).alias("recency_days"), F.max(known(days)).alias("_first"), F.count_if(earlier).alias("frequency"),
        F.sum(known(F.col("total_amount"))).alias("monetary"), *recent,
        (F.count_if((date >= at) & (date < ts_literal(until))) == 0).alias("churned"))
        .where(F.col("frequency") > 0))
    log = lambda c: F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))
    return found.select(
        "customer_id", "recency_days", "frequency", "monetary", "churned",
        log(F.col("recency_days")).alias("since_last"), log(F.col("_first")).alias("since_first"),
        log(F.col("frequency")).alias("orders"), log(F.coalesce("monetary", F.lit(0))).alias("spend"),
        log((F.col("_first") - F.col("recency_days")) / F.col("frequency")).alias("mean_gap"),
        *[log(F.col(f"_{n}")).alias(f"orders_{n}") for n in RECENT_DAYS])


def churn_scores(orders: DataFrame, cutoff: datetime, until: datetime) -> DataFrame:
    """Customers with an order before ``cutoff``: recency, frequency, spend, whether they ``churned`` by
    ``until``, and ``churn_score``, their predicted chance of it.

    The model sees only orders before ``cutoff``: it learns from customers as they were one period
    (``until`` - ``cutoff``) earlier. With nobody to learn from, every score is 0.5. ``orders`` is read
    several times.
    """
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = orders.where(F.col("order_date") < ts_literal(cutoff))
    examples = vectors.transform(features_at(past, cutoff - (until - cutoff), cutoff)
                                 .withColumn("label", F.col("churned").cast("double")))
    scored = features_at(orders, cutoff, until)
    classes = examples.select("label").distinct().count()
    if classes == 2:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(examples)
        weighted = [F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)]
        score = 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))
    else:  # nobody to learn from, or everybody did the same
        share = examples.agg(F.avg("label")).first()[0]
        score = F.lit(0.5 if share is None else float(share))
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "churned", score.alias("churn_score"))
