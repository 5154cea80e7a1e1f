"""Erasure of personal data from a type 2 customer history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import sha256_hex

PERSONAL_COLUMNS = ["first_name", "last_name", "email", "phone", "address_line1", "address_line2", "postal_code",
                    "date_of_birth"]


def erased_key() -> Column:
    """The surrogate key of an erased customer, which no longer depends on the e-mail address."""
    return sha256_hex("customer_id")


def erase_deactivated(history: DataFrame) -> DataFrame:
    """``history`` without the personal data of customers whose last version is inactive.

    All their versions lose the personal columns and get the key of ``erased_key``; the last one expires
    at its change time, so they have no current version. Rows of other customers, and all other columns,
    stay as they are. Applied again, it changes nothing.
    """
    versions = Window.partitionBy("customer_id")
    marked = history.withColumns({
        "_erased": ~F.coalesce(F.max_by("is_active", "scd_version").over(versions), F.lit(True)),
        "_last": F.col("scd_version") == F.max("scd_version").over(versions),
    })
    expired = F.col("_erased") & F.col("_last")
    emptied = {c: F.when(~F.col("_erased"), F.col(c)) for c in PERSONAL_COLUMNS}
    return marked.withColumns(emptied | {
        "customer_sk": F.when(F.col("_erased"), erased_key()).otherwise(F.col("customer_sk")),
        "effective_end_date": F.when(expired, F.col("last_modified")).otherwise(F.col("effective_end_date")),
        "is_current": F.col("is_current") & ~expired,
    }).select(*history.columns)


def newly_erased(before: DataFrame, after: DataFrame) -> DataFrame:
    """``customer_id``, ``versions``: the customers that ``after`` erases and ``before`` doesn't, with the
    number of their versions. Holds no personal data."""
    erased = lambda history: history.where(F.col("customer_sk") == erased_key())
    open_before = before.where((F.col("customer_sk") != erased_key()) | F.col("is_current"))
    return (erased(after).join(open_before.select("customer_id"), "customer_id", "left_semi")
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions")))
