"""Helpers shared by the operators: table reads, saved intermediate results, skew-proof lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root

# White space as the operators see it: the ASCII blank and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def in_small_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """``docs`` for a Python function: texts can be long, so few of them go to Python at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= rows:
        conf.set(setting, str(rows))
    return docs


def full_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def row_id() -> Column:
    """The id of a row for the pipeline's stages: a null id counts as the least of all."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under the session's shared checkpoint folder.

    Later reads survive lost executors, and non-deterministic row order is fixed from here on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def doc_bucket(name: str, modulus: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``modulus``: the fold that an id belongs to."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % modulus


def attach(rows: DataFrame, table: DataFrame, key: str, size: str, share: int = 1000) -> DataFrame:
    """``rows`` joined (inner) with the one row of ``table`` per ``key``, whatever the skew.

    ``size`` counts a key's rows. At most ``share`` keys can own ``1/share`` of all rows each, so
    their table rows are broadcast and their many rows stay where they are; all other keys meet
    in a shuffled join, where no key is large. Give saved inputs: both are read more than once.
    """
    total = table.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(table.where(F.col(size) * share >= total))
    cold = table.where(F.col(size) * share < total)
    return (rows.join(hot, key)
            .unionByName(rows.join(hot.select(key), key, "left_anti").join(cold, key)))
