"""Sales reports over the star schema and the customer history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators import kpis
from orderlake.operators.baskets import bought_together
from orderlake.operators.churn import churn_scores as score_churn
from orderlake.operators.forecast import store_forecast, weekly_counts
from orderlake.operators.prices import price_changes, sales_around
from orderlake.plans.common import REPORT_AS_OF, JobContext, materialized
from orderlake.plans.customers import scd2_history_replay
from orderlake.plans.gold import GoldFrames
from orderlake.plans.silver import SilverFrames
from orderlake.sources.feeds import PRODUCTS

CHURN_CUTOFF = datetime(2025, 10, 1)  # scores are as of then; what followed shows how good they are
FORECAST_CUTOFF, FORECAST_WEEKS = datetime(2025, 10, 1), 13

# What is totalled over, as bits: 1 the category, 2 the store.
LEVELS = {0: "store_category", 1: "store", 2: "category", 3: "month"}


def sales_by_level(fact: DataFrame) -> DataFrame:
    """Sums and distinct orders and customers of ``fact`` (sales with their category) per month, at each
    of the four ``LEVELS`` of store and category.

    Each order and customer is marked on the first of its rows within every group it can be counted in, so
    the levels only sum marks. Lines are summed per customer, store and category first; what a guest
    account bought is few rows from then on. An order belongs to one store, customer and month.
    """
    month, sums = ["order_year", "order_month"], ["quantity", "revenue", "gross_profit"]
    in_order = Window.partitionBy("order_id").orderBy("category")
    line = F.row_number().over(in_order)
    lines = fact.select(*month, "customer_id", "store_id", "category", *sums, (line == 1).cast("int").alias("_order"),
                        (line == F.rank().over(in_order)).cast("int").alias("_order_category"))
    per_customer = (lines.groupBy(*month, "customer_id", "store_id", "category")
                    .agg(*[F.sum(c).alias(c) for c in ("_order", "_order_category", *sums)]))
    by_store = Window.partitionBy(*month, "customer_id").orderBy("store_id")
    by_category = Window.partitionBy(*month, "customer_id", "category").orderBy("store_id")
    row, known = F.row_number().over(by_store), F.col("customer_id").isNotNull()
    marked = per_customer.withColumns({
        "_customer": (known & (row == 1)).cast("int"),
        "_customer_store": (known & (row == F.rank().over(by_store))).cast("int"),
        "_customer_category": (known & (F.row_number().over(by_category) == 1)).cast("int"),
        "_customer_both": known.cast("int")})
    totalled = F.grouping_id().cast("int")
    at_level = lambda *marks: F.array(*[F.sum(m) for m in marks])[totalled]  # in the order of LEVELS
    sets = [[*month, "store_id", "category"], [*month, "store_id"], [*month, "category"], month]
    return (marked.groupingSets(sets, *month, "store_id", "category")
            .agg(totalled.alias("_totalled"),
                 at_level("_order_category", "_order", "_order_category", "_order").alias("orders"),
                 at_level("_customer_both", "_customer_store", "_customer_category", "_customer").alias("customers"),
                 F.sum("quantity").alias("units"), F.sum("revenue").cast("decimal(32,2)").alias("revenue"),
                 F.sum("gross_profit").cast("decimal(34,2)").alias("gross_profit")))


def sales_by_store_and_category(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                                as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Fulfilled sales per month by store and product category, with subtotals and month totals.

    Orders and customers are distinct counts, so they do not add up across rows.
    """
    frames = GoldFrames(JobContext.create(spark, source_dir, lake_root, as_of=as_of))
    stores = frames.silver.stores().select("store_id", "store_name")
    level = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])
    return (sales_by_level(kpis.with_status(frames.fact_sales(["category"]), kpis.FULFILLED))
            .join(stores, "store_id", "left")
            .select("order_year", "order_month", level[F.col("_totalled")].alias("level"), "store_id", "store_name",
                    "category", "orders", "customers", "units", "revenue", "gross_profit"))


def sales_by_tier_at_order(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                           as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Fulfilled orders per month by the loyalty tier that the customer held when ordering.

    Orders from before a customer's first version count for that version. ``moved_orders`` are
    those whose customer holds another tier now. A customer has at most one version a day, so the
    versions of one fit in a row.
    """
    frames = GoldFrames(JobContext.create(spark, source_dir, lake_root, as_of=as_of))
    version = F.struct("scd_version", "effective_start_date", "effective_end_date", "loyalty_tier")
    held = frames.lookup("customer_tiers", scd2_history_replay(spark, source_dir, as_of).groupBy("customer_id").agg(
        F.collect_list(version).alias("versions"), F.max_by("loyalty_tier", "scd_version").alias("tier_now")))
    ordered = F.col("order_date")
    valid = F.filter("versions", lambda v: ((v["scd_version"] == 1) | (v["effective_start_date"] <= ordered))
                     & (v["effective_end_date"].isNull() | (ordered < v["effective_end_date"])))
    orders = (kpis.with_status(frames.silver.orders(), kpis.FULFILLED).join(held, "customer_id", "left")
              .withColumn("loyalty_tier", F.get(valid, F.lit(0))["loyalty_tier"]))
    moved = F.col("versions").isNotNull() & ~F.col("loyalty_tier").eqNullSafe(F.col("tier_now"))
    return (orders.groupBy("order_year", "order_month", "loyalty_tier")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
                 F.sum("total_amount").alias("revenue"), F.count_if(moved).alias("moved_orders")))


def products_bought_together(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Pairs of products that share at least three orders, with confidence both ways and lift."""
    silver = SilverFrames(JobContext.create(spark, source_dir, lake_root), use_stored=True)
    items = (silver.order_lines().select("order_id", "product_id")
             .join(silver.order_ids(), "order_id", "left_semi").distinct())
    return bought_together(materialized(items))


def churn_scores(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                 cutoff: datetime = CHURN_CUTOFF, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Every customer's predicted chance to order nothing from ``cutoff`` to ``as_of``, and what they did."""
    silver = SilverFrames(JobContext.create(spark, source_dir, lake_root, as_of=as_of), use_stored=True)
    booked = kpis.with_status(silver.orders(), kpis.BOOKED).select("customer_id", "order_date", "total_amount")
    return score_churn(materialized(booked), cutoff, as_of)


def store_order_forecast(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                         cutoff: datetime = FORECAST_CUTOFF, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Expected orders of every store in each week after ``cutoff``, beside those that came."""
    silver = SilverFrames(JobContext.create(spark, source_dir, lake_root), use_stored=True)
    return store_forecast(materialized(weekly_counts(silver.orders(), cutoff)), cutoff, weeks)


def price_change_effects(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                         days: int = 90, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Units, revenue and gross profit in the ``days`` before and after each price change of a product."""
    frames = GoldFrames(JobContext.create(spark, source_dir, lake_root, as_of=as_of))
    changes = materialized(price_changes(frames.ctx.feed(PRODUCTS.name)))
    return sales_around(changes, kpis.with_status(frames.fact_sales(), kpis.FULFILLED), days, as_of)
