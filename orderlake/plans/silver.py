"""Silver jobs: current, cleaned state of each feed, upserted into stored silver tables.

Each job reads one feed from a source folder, reduces it to the newest version per key, cleans
it, merges it into the stored silver table by key (stamping ``_run_id`` and
``_silver_created_at`` on written rows) and returns the stored table's business columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleanse import (CUSTOMER_COLUMNS, ORDER_COLUMNS, ORDER_LINE_COLUMNS,
                                         PRODUCT_COLUMNS, STORE_COLUMNS, clean_order_line_rows,
                                         clean_product_rows, customers_current, mask_pii,
                                         newest_versions, order_lines_current, orders_current,
                                         products_current, stores_current, valid_rows)
from orderlake.plans.common import REPORT_AS_OF, JobContext, store_upsert
from orderlake.sources.feeds import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, STORES

SILVER = "silver"


class SilverFrames:
    """Current silver state of one source folder, as lazy DataFrames.

    With ``use_stored`` (for jobs that only read silver), a silver table already stored in the
    job's lake is read as it is (current rows only); otherwise, and for the jobs that build
    silver, the state is computed from the feeds.
    """

    def __init__(self, ctx: JobContext, use_stored: bool = False):
        self.ctx = ctx
        self.use_stored = use_stored

    def _stored(self, feed, columns: list[str]) -> DataFrame | None:
        if not self.use_stored:
            return None
        stored = self.ctx.lake.read_snapshot(SILVER, feed.silver_table)
        if stored is None:
            return None
        if "is_current" in stored.columns:
            stored = stored.where(F.col("is_current"))
        return valid_rows(stored, feed).select(*columns)

    def customers(self) -> DataFrame:
        stored = self._stored(CUSTOMERS, CUSTOMER_COLUMNS)
        if stored is not None:
            return stored
        return customers_current(self.ctx.feed(CUSTOMERS.name), self.ctx.as_of)

    def products(self) -> DataFrame:
        stored = self._stored(PRODUCTS, PRODUCT_COLUMNS)
        return stored if stored is not None else products_current(self.ctx.feed(PRODUCTS.name))

    def stores(self) -> DataFrame:
        stored = self._stored(STORES, STORE_COLUMNS)
        return stored if stored is not None else stores_current(self.ctx.feed(STORES.name))

    def orders(self) -> DataFrame:
        stored = self._stored(ORDERS, ORDER_COLUMNS)
        return stored if stored is not None else orders_current(self.ctx.feed(ORDERS.name))

    def order_ids(self) -> DataFrame:
        """The ids of all orders, possibly repeated. No order is ever dropped, so the feed's ids do."""
        stored = self._stored(ORDERS, [ORDERS.key])
        return stored if stored is not None else self.ctx.feed(ORDERS.name).select(ORDERS.key)

    def order_lines(self) -> DataFrame:
        stored = self._stored(ORDER_LINES, ORDER_LINE_COLUMNS)
        if stored is not None:
            return stored
        return order_lines_current(self.ctx.feed(ORDER_LINES.name))


def _stored(ctx: JobContext, feed, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Merge current rows into the stored table, where a newer stored version stays, and read it back."""
    stamped = rows.select(*columns, "landed_at").withColumns(ctx.silver_stamp())
    stored = store_upsert(ctx, SILVER, feed.silver_table, stamped, [feed.key], version_order=feed.version_order)
    return valid_rows(stored, feed).select(*columns)


def customers_cleaned(spark: SparkSession, source_dir: str,
                      as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Newest version of every customer with normalised text, email validity, age and key."""
    ctx = JobContext.create(spark, source_dir, as_of=as_of)
    return SilverFrames(ctx).customers().select(*CUSTOMER_COLUMNS)


def mask_customer_pii(spark: SparkSession, source_dir: str,
                      as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Cleaned customers with email and phone pseudonymised (SHA-256 of the cleaned text).

    The surrogate key and email validity are computed before masking, from the real address.
    """
    ctx = JobContext.create(spark, source_dir, as_of=as_of)
    masked = mask_pii(SilverFrames(ctx).customers(), ["email", "phone"])
    return masked.select("customer_id", "customer_sk", "first_name", "last_name", "email", "phone",
                         "email_valid", "city", "country", "loyalty_tier")


def silver_products(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Current priced products with normalised text and margin, upserted by product_id."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    rows = clean_product_rows(newest_versions(ctx.feed(PRODUCTS.name), PRODUCTS))
    return _stored(ctx, PRODUCTS, rows, PRODUCT_COLUMNS)


def silver_stores(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Current stores (newest landed version) with normalised code, country and city."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    return _stored(ctx, STORES, SilverFrames(ctx).stores(), STORE_COLUMNS)


def silver_orders(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Current orders with normalised status, repaired charges, period columns, suspicious flag."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    return _stored(ctx, ORDERS, SilverFrames(ctx).orders(), ORDER_COLUMNS)


def silver_order_lines(spark: SparkSession, source_dir: str,
                       lake_root: str | None = None) -> DataFrame:
    """Current valid order lines with the recomputed line total, upserted by line_id."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    rows = clean_order_line_rows(newest_versions(ctx.feed(ORDER_LINES.name), ORDER_LINES))
    return _stored(ctx, ORDER_LINES, rows, ORDER_LINE_COLUMNS)


def suspicious_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with a zero total that are not cancelled (NULL totals are not listed)."""
    ctx = JobContext.create(spark, source_dir)
    return (SilverFrames(ctx).orders().where(F.col("is_suspicious"))
            .select("order_id", "order_number", "customer_id", "status", "total_amount",
                    "order_date"))
