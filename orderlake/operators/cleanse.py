"""Silver-layer cleansing: newest version per key, normalised text and repaired values.

Each ``clean_*_rows`` function is row-level (no shuffle) and keeps every input column it does
not rewrite, so callers can carry bookkeeping columns such as ``landed_at``. The ``*_current``
functions add the newest-version-per-key reduction in front.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (date_literal, email_is_valid, sha256_hex, trimmed, trimmed_lower,
                                 trimmed_title, trimmed_upper)
from orderlake.operators.dedup import latest_per_key
from orderlake.sources.feeds import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, STORES

CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "address_line1", "address_line2",
    "city", "country", "postal_code", "date_of_birth", "gender", "loyalty_tier", "created_at",
    "last_modified", "is_active", "email_valid", "age", "customer_sk",
]
PRODUCT_COLUMNS = [
    "product_id", "product_code", "product_name", "category", "subcategory", "brand",
    "unit_price", "cost_price", "margin_pct", "weight_kg", "is_active", "created_at",
    "last_modified",
]
STORE_COLUMNS = [
    "store_id", "store_code", "store_name", "store_type", "city", "region", "country",
    "manager_name", "open_date", "is_active", "created_at",
]
ORDER_COLUMNS = [
    "order_id", "order_number", "customer_id", "store_id", "order_date", "required_date",
    "shipped_date", "status", "shipping_cost", "discount_pct", "tax_amount", "total_amount",
    "payment_method", "notes", "created_at", "last_modified", "order_year", "order_month",
    "is_suspicious",
]
ORDER_LINE_COLUMNS = [
    "line_id", "order_id", "product_id", "quantity", "unit_price", "discount_amt", "line_total",
    "line_total_calc", "created_at", "last_modified",
]

# Days per year used to turn a birth date into an age in whole years.
DAYS_PER_YEAR = 365.25


def newest_versions(df: DataFrame, feed) -> DataFrame:
    return latest_per_key(df, [feed.key], feed.version_order)


def valid_rows(df: DataFrame, feed) -> DataFrame:
    """Without products that have no price and lines that have no quantity or price.

    Silver stores such versions too, so that they replace the valid ones they void; readers leave
    them out.
    """
    if feed is PRODUCTS:
        return df.where(F.col("unit_price") > 0)
    if feed is ORDER_LINES:
        return df.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    return df


# Customers ---------------------------------------------------------------------------------

def clean_customer_rows(df: DataFrame, as_of: date | datetime | str) -> DataFrame:
    """Normalise customer text, then derive email validity, age and the surrogate key.

    The surrogate key is the SHA-256 of ``customer_id|cleaned email`` ('' for a NULL email).
    """
    cleaned = df.withColumns({
        "email": trimmed_lower("email"),
        "first_name": trimmed_title("first_name"),
        "last_name": trimmed_title("last_name"),
        "city": trimmed_title("city"),
        "loyalty_tier": trimmed_title("loyalty_tier"),
        "country": trimmed_upper("country"),
        "gender": trimmed_upper("gender"),
    })
    return cleaned.withColumns({
        "email_valid": email_is_valid("email"),
        "age": F.floor(F.datediff(date_literal(as_of), F.col("date_of_birth"))
                       / F.lit(DAYS_PER_YEAR)).cast("int"),
        "customer_sk": F.sha2(F.concat_ws("|", F.col("customer_id").cast("string"),
                                          F.coalesce(F.col("email"), F.lit(""))), 256),
    })


def customers_current(df: DataFrame, as_of: date | datetime | str) -> DataFrame:
    """Newest version of every customer, cleaned. No row is dropped for bad values."""
    return clean_customer_rows(newest_versions(df, CUSTOMERS), as_of)


def mask_pii(df: DataFrame, columns) -> DataFrame:
    """Replace each listed column by the SHA-256 of its text; absent columns are ignored.

    An unsalted hash is a pseudonym: equal inputs give equal outputs, so joins and distinct
    counts still work, but the value is not recoverable from the output alone.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: sha256_hex(c) for c in present})


# Products ----------------------------------------------------------------------------------

def margin_percent(price: str = "unit_price", cost: str = "cost_price") -> F.Column:
    """``round((price - cost) / price * 100, 2)`` when cost > 0, else NULL; exact decimals."""
    ratio = F.try_divide((F.col(price) - F.col(cost)) * F.lit(100), F.col(price))
    return F.when(F.col(cost) > 0, F.round(ratio, 2).cast("double"))


def clean_product_rows(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "product_code": trimmed_upper("product_code"),
        "product_name": trimmed("product_name"),
        "brand": trimmed("brand"),
        "category": trimmed_title("category"),
        "subcategory": trimmed_title("subcategory"),
        "margin_pct": margin_percent(),
    })


def products_current(df: DataFrame) -> DataFrame:
    """Newest version per product, kept only when that version has a positive price."""
    return clean_product_rows(valid_rows(newest_versions(df, PRODUCTS), PRODUCTS))


# Stores ------------------------------------------------------------------------------------

def clean_store_rows(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "store_code": trimmed_upper("store_code"),
        "country": trimmed_upper("country"),
        "store_name": trimmed("store_name"),
        "city": trimmed_title("city"),
    })


def stores_current(df: DataFrame) -> DataFrame:
    """Stores have no change time: the newest landed version per store wins."""
    return clean_store_rows(newest_versions(df, STORES))


# Orders ------------------------------------------------------------------------------------

def clean_order_rows(df: DataFrame) -> DataFrame:
    """Normalise order text and repair charges.

    Negative shipping becomes 0; a discount outside 0..100 becomes 0 (not the nearest bound);
    NULLs stay NULL. ``is_suspicious`` flags a zero total on an order that is not cancelled.
    """
    cleaned = df.withColumns({
        "order_number": trimmed_upper("order_number"),
        "status": trimmed_title("status"),
        "payment_method": trimmed_title("payment_method"),
        "shipping_cost": F.when(F.col("shipping_cost") < 0, F.lit(0).cast("decimal(8,2)"))
                          .otherwise(F.col("shipping_cost")),
        "discount_pct": F.when((F.col("discount_pct") < 0) | (F.col("discount_pct") > 100),
                               F.lit(0).cast("decimal(5,2)"))
                         .otherwise(F.col("discount_pct")),
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
    })
    return cleaned.withColumn(
        "is_suspicious", (F.col("total_amount") == 0) & (F.col("status") != F.lit("Cancelled")))


def orders_current(df: DataFrame) -> DataFrame:
    """Newest version of every order, cleaned. No order is dropped."""
    return clean_order_rows(newest_versions(df, ORDERS))


# Order lines -------------------------------------------------------------------------------

def clean_order_line_rows(df: DataFrame) -> DataFrame:
    """Recompute the line total exactly."""
    return df.withColumn("line_total_calc",
                         F.round(F.col("quantity") * F.col("unit_price") - F.col("discount_amt"),
                                 2).cast("decimal(22,2)"))


def order_lines_current(df: DataFrame) -> DataFrame:
    """Newest version per line; the line is dropped when that version is invalid."""
    return clean_order_line_rows(valid_rows(newest_versions(df, ORDER_LINES), ORDER_LINES))
