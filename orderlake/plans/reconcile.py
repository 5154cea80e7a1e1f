"""Reconciliation jobs: order totals against lines, broken references, layer row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import reconcile
from orderlake.plans.common import JobContext, materialized
from orderlake.plans.silver import SilverFrames
from orderlake.sources.feeds import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, STORES


def order_total_reconciliation(spark: SparkSession, source_dir: str,
                               lake_root: str | None = None) -> DataFrame:
    """Current orders whose total differs from their current lines by more than 1.00."""
    frames = SilverFrames(JobContext.create(spark, source_dir, lake_root), use_stored=True)
    return reconcile.order_total_reconciliation(frames.orders(), frames.order_lines())


def orphan_references(spark: SparkSession, source_dir: str,
                      lake_root: str | None = None) -> DataFrame:
    """Current orders and lines pointing at a customer, store, order or product that no
    version of the parent feed contains."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    frames = SilverFrames(ctx, use_stored=True)
    orders = materialized(frames.orders().select("order_id", "customer_id", "store_id"))
    lines = materialized(frames.order_lines().select("line_id", "order_id", "product_id"))
    return reconcile.union_all([
        reconcile.missing_references(orders, "order_id", "customer_id", ctx.feed(CUSTOMERS.name),
                                     CUSTOMERS.key, "order_headers.customer_id"),
        reconcile.missing_references(orders, "order_id", "store_id", ctx.feed(STORES.name),
                                     STORES.key, "order_headers.store_id"),
        reconcile.missing_references(lines, "line_id", "order_id", ctx.feed(ORDERS.name),
                                     ORDERS.key, "order_lines.order_id"),
        reconcile.missing_references(lines, "line_id", "product_id", ctx.feed(PRODUCTS.name),
                                     PRODUCTS.key, "order_lines.product_id"),
    ])


def row_count_reconciliation(spark: SparkSession, source_dir: str,
                             lake_root: str | None = None) -> DataFrame:
    """Per feed: landed rows, distinct keys and current silver rows (PASS when silver <= bronze)."""
    ctx = JobContext.create(spark, source_dir, lake_root)
    frames = SilverFrames(ctx, use_stored=True)
    silver = {CUSTOMERS.name: frames.customers(), PRODUCTS.name: frames.products(),
              STORES.name: frames.stores(), ORDERS.name: frames.orders(),
              ORDER_LINES.name: frames.order_lines()}
    return reconcile.union_all([
        reconcile.layer_row_counts(feed, ctx.feed(feed.name), silver[feed.name])
        for feed in (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_LINES)])
