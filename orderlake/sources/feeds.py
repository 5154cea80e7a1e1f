"""The five change feeds landed from the order system, and how to read source tables.

Each feed has a key (its first column), a change-time column used for incremental extraction,
and the columns ingestion requires before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Feed:
    name: str
    key: str
    change_column: str
    required: tuple[str, ...]
    silver_table: str
    # Ordering that picks the newest version of a key: greatest first.
    version_order: tuple[str, ...]


# Feed catalogue: key, change column, columns required at ingestion, silver table name.
CUSTOMERS = Feed("crm_customers", "customer_id", "last_modified",
                 ("customer_id", "email", "last_modified"), "silver_customers",
                 ("last_modified", "landed_at"))
PRODUCTS = Feed("catalog_products", "product_id", "last_modified",
                ("product_id", "product_code", "unit_price"), "silver_products",
                ("last_modified", "landed_at"))
STORES = Feed("store_sites", "store_id", "created_at",
              ("store_id", "store_code"), "silver_stores",
              ("landed_at",))
ORDERS = Feed("order_headers", "order_id", "last_modified",
              ("order_id", "customer_id", "order_date"), "silver_sales_orders",
              ("last_modified", "landed_at"))
ORDER_LINES = Feed("order_lines", "line_id", "last_modified",
                   ("line_id", "order_id", "product_id", "quantity"), "silver_order_lines",
                   ("last_modified", "landed_at"))

FEEDS: tuple[Feed, ...] = (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_LINES)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def table_path(source_dir: str, name: str) -> str:
    """Location of a source table stored as ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table (feed, log or catalogue) from a folder of Parquet tables."""
    return spark.read.parquet(table_path(source_dir, name))


def read_feed(spark: SparkSession, source_dir: str, feed: Feed | str) -> DataFrame:
    name = feed.name if isinstance(feed, Feed) else feed
    return read_table(spark, source_dir, name)
