"""Gold jobs: star schema, monthly KPIs, cohorts, RFM segments and the dashboard views on them.

Gold tables are pure functions of silver state and are rewritten as full snapshots. The jobs
that own a gold table write it (with ``_gold_created_at`` where the table carries it) and
return the stored rows; the dashboard views are computed on the fly from the same plans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import year_month_label
from orderlake.operators import cohorts, kpis, rfm, star
from orderlake.plans.common import REPORT_AS_OF, JobContext, materialized, store_snapshot
from orderlake.plans.silver import SilverFrames

GOLD = "gold"
LOOKUPS = "lookups"


class GoldFrames:
    """Lazily built gold DataFrames over the silver frames of one source folder."""

    def __init__(self, ctx: JobContext):
        self.ctx = ctx
        self.silver = SilverFrames(ctx, use_stored=True)

    def current_customers(self) -> DataFrame:
        """Current customer versions.

        After any sequence of loads that together cover the whole feed in change order, the
        current type 2 version of a customer carries the values of its newest row, so the
        newest cleaned version per customer is used directly (one window instead of replaying
        the merges).
        """
        return self.silver.customers()

    def lookup(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` (one per key) stored in the lake and read back.

        Joined to a plain scan, a hot key's rows can be split by adaptive execution; they cannot
        where the other side comes from a window or an aggregation.
        """
        return store_snapshot(self.ctx, LOOKUPS, name, rows)

    def fact_sales(self, product_columns: Sequence[str] = ()) -> DataFrame:
        """The sales fact, with ``product_columns`` of each line's product if wanted."""
        keys = self.lookup("customer_keys", self.current_customers().select("customer_id", "customer_sk"))
        costs = self.lookup("product_costs", self.silver.products().select("product_id", "cost_price", *product_columns))
        return star.fact_sales(self.silver.order_lines(), self.silver.orders(), keys, costs, product_columns)

    def booked_orders(self) -> DataFrame:
        return kpis.with_status(self.silver.orders(), kpis.BOOKED)

    def monthly_kpis(self) -> DataFrame:
        orders = materialized(self.silver.orders())
        return kpis.monthly_kpis(orders, kpis.baskets_from_lines(self.silver.order_lines(), orders))

    def monthly_order_metrics(self) -> DataFrame:
        """The order measures of the monthly KPIs alone (what the headline needs)."""
        return (kpis.monthly_order_metrics(self.silver.orders())
                .withColumn("year_month", year_month_label("order_year", "order_month")))

    def cohort_retention(self) -> DataFrame:
        return cohorts.cohort_retention(self.booked_orders())

    def rfm_metrics(self) -> DataFrame:
        return rfm.rfm_metrics(self.silver.orders(), self.ctx.as_of)

    def segments(self) -> DataFrame:
        return rfm.rfm_segments(self.rfm_metrics())


def _gold_table(ctx: JobContext, table: str, rows: DataFrame, stamped: bool,
                partition_by: list[str] | None = None) -> DataFrame:
    columns = rows.columns
    if stamped:
        rows = rows.withColumns(ctx.gold_stamp())
    if partition_by:
        # Rebalance lets adaptive execution split a heavy month and merge light ones, so each
        # partition folder gets a few well-sized files instead of one file per task.
        rows = rows.hint("rebalance", *partition_by)
        ctx.lake.write_snapshot(rows, GOLD, table, partition_by=partition_by)
        return ctx.lake.read_snapshot(GOLD, table, rows.schema).select(*columns)
    return store_snapshot(ctx, GOLD, table, rows).select(*columns)


def gold_dim_customer(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                      as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Customer dimension: current type 2 versions, full name, age band, hashed contact data."""
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    dim = star.dim_customer(GoldFrames(ctx).current_customers())
    return _gold_table(ctx, "dim_customer", dim, stamped=True)


def gold_dim_product(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Product dimension with margin band."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    return _gold_table(ctx, "dim_product", star.dim_product(SilverFrames(ctx, use_stored=True).products()), False)


def gold_dim_store(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Store dimension: ten descriptive columns of the current stores."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    return _gold_table(ctx, "dim_store", star.dim_store(SilverFrames(ctx, use_stored=True).stores()), False)


def date_dimension(ctx: JobContext, orders: DataFrame, holidays: Sequence[date] = (),
                   today: date | None = None) -> DataFrame:
    """One row per day of every calendar year that holds an order; without orders, today alone."""
    today = today or ctx.as_of.date()
    first, last = orders.agg(F.min("order_date"), F.max("order_date")).first()
    span = (date(first.year, 1, 1), date(last.year, 12, 31)) if first else (today, today)
    return star.dim_date(ctx.spark, *span, holidays, today)


def gold_dim_date(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                  holidays: Sequence[date] = (), today: date | None = None) -> DataFrame:
    """Date dimension covering every calendar year that holds an order.

    ``holidays`` are the days to flag, by default none. The year range is read from the orders (one small aggregate); one row per day.
    """
    ctx = JobContext.create(spark, source_dir, lake_root)
    return _gold_table(ctx, "dim_date", date_dimension(ctx, ctx.feed("order_headers"), holidays, today), stamped=False)


def gold_fact_sales(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                    as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Sales fact at order-line grain, written as a full snapshot partitioned by order month."""
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    return _gold_table(ctx, "fact_sales", GoldFrames(ctx).fact_sales(), stamped=False,
                       partition_by=["order_year", "order_month"])


def gold_monthly_kpis(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                      as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Monthly booked-order KPIs with basket sizes and all-time customer value measures."""
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    return _gold_table(ctx, "agg_monthly_kpis", GoldFrames(ctx).monthly_kpis(), stamped=True)


def gold_cohort_analysis(spark: SparkSession, source_dir: str,
                         lake_root: str | None = None) -> DataFrame:
    """Monthly acquisition cohorts and their retention at each later month."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    return _gold_table(ctx, "cohort_analysis", GoldFrames(ctx).cohort_retention(), stamped=True)


def gold_customer_segments(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                           as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """RFM metrics, fixed-threshold scores and segment per customer with fulfilled orders."""
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    return _gold_table(ctx, "customer_segments", GoldFrames(ctx).segments(), stamped=True)


# Dashboard views -----------------------------------------------------------------------------

def stored_or_built(ctx: JobContext, table: str, build: Callable[[GoldFrames], DataFrame]) -> DataFrame:
    """A gold table as the lake holds it, or built from silver where it does not."""
    stored = ctx.lake.read_snapshot(GOLD, table)
    return build(GoldFrames(ctx)) if stored is None else stored.drop("_gold_created_at")


def _retention(ctx: JobContext) -> DataFrame:
    return stored_or_built(ctx, "cohort_analysis", GoldFrames.cohort_retention)


def _segments(ctx: JobContext) -> DataFrame:
    return stored_or_built(ctx, "customer_segments", GoldFrames.segments)


def acquisition_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's acquisition month, first order date and booked order count."""
    ctx = JobContext.create(spark, source_dir)
    return cohorts.acquisition_cohorts(GoldFrames(ctx).booked_orders())


def cohort_matrix(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Cohort-by-offset grid of retention rates (columns M0, M1, ...)."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    # The grid's columns depend on the greatest offset, so the small retention table is read
    # twice; it is computed once.
    return cohorts.cohort_matrix(spark, materialized(_retention(ctx)))


def segment_distribution(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                         as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Customers per RFM segment with mean spend, frequency and recency."""
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    return rfm.segment_distribution(_segments(ctx))


def customer_scores(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                    as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per-customer RFM listing with spend rounded to cents."""
    ctx = JobContext.create(spark, source_dir, lake_root, as_of=as_of)
    return rfm.customer_scores(_segments(ctx))


def rfm_quantile_scores(spark: SparkSession, source_dir: str,
                        as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """RFM scores by approximate quartiles of the customer population."""
    ctx = JobContext.create(spark, source_dir, as_of=as_of)
    return rfm.rfm_quantile_scores(GoldFrames(ctx).rfm_metrics())


def customer_ltv_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sketch-based median of per-customer fulfilled spend."""
    ctx = JobContext.create(spark, source_dir)
    return kpis.customer_ltv_approx(SilverFrames(ctx).orders())


def headline_kpis(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Revenue, orders, customers and mean order value of the latest booked month."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    return kpis.headline_kpis(stored_or_built(ctx, "agg_monthly_kpis", GoldFrames.monthly_order_metrics))


def kpi_series(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Monthly KPI series for charts, rounded to 2 places."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    return kpis.kpi_series(stored_or_built(ctx, "agg_monthly_kpis", GoldFrames.monthly_kpis))


def top_margin_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` current products with the highest margin (ties by product id), ranked."""
    ctx = JobContext.create(spark, source_dir)
    top = (SilverFrames(ctx).products().where(F.col("margin_pct").isNotNull())
           .orderBy(F.col("margin_pct").desc(), F.col("product_id").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("margin_pct").desc(),
                                              F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "product_code",
                      "product_name", "category", "margin_pct")


def cohort_listing(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Cohort retention rows in cohort and offset order, for the cohort page."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    return (_retention(ctx)
            .orderBy("cohort_year", "cohort_month", "order_period_months"))
