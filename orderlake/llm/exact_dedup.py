"""Exact deduplication of texts against immutable snapshots.

A snapshot is the set of text digests already in the corpus, split into buckets, with one static
binary fuse filter per bucket. Incoming texts are first reduced to one row per digest, which groups
duplicates inside the batch. Each bucket's filter then screens the batch's digests: a negative is
certainly new, a positive is looked up in the exact bucket. Digests have 64 bits and may collide,
so whatever looks equal is grouped by its bytes before anything is called a copy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import attach, full_text, read_documents, row_id, saved
from orderlake.llm.fuse_filter import build_filter, filter_contains

# Digests that one bucket, and so one filter, holds on average.
BUCKET_DIGESTS = 50_000


@dataclass
class Snapshot:
    """``digests``: bucket, digest. ``filters``: bucket, filter (bytes)."""
    digests: DataFrame
    filters: DataFrame


def build_snapshot(digests: DataFrame) -> Snapshot:
    """The immutable snapshot of distinct ``digests`` (bucket, digest)."""
    def one_filter(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1],
                             "filter": [build_filter(rows["digest"].to_numpy())]})

    filters = digests.groupBy("bucket").applyInPandas(one_filter, "bucket long, filter binary")
    return Snapshot(digests, saved(filters))


def known_digests(incoming: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The ``incoming`` digests (bucket, digest; distinct) that the snapshot holds."""
    def screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        hit = np.zeros(len(rows), bool)
        for data in filters["filter"]:
            hit |= filter_contains(data, rows["digest"].to_numpy())
        return rows[hit]

    positives = (incoming.select("bucket", "digest").groupBy("bucket")
                 .cogroup(snapshot.filters.groupBy("bucket"))
                 .applyInPandas(screen, "bucket long, digest long"))
    return positives.join(snapshot.digests, ["bucket", "digest"], "left_semi")


def duplicate_groups(docs: DataFrame, in_snapshot: Column | None = None,
                     digest: Column | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs doc_id (not null) and text; other columns are ignored. Rows for which
    ``in_snapshot`` holds form the stored snapshot (default: half of the ids, by hash), the others
    are the incoming batch; the groups are the same however they are dealt. Equal texts form a
    group, and its greatest doc_id stays. A null text counts as empty, and empty texts equal each
    other. An empty table gives no rows. ``digest`` is a 64-bit hash of the column ``text``.
    """
    in_snapshot = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0 if in_snapshot is None else in_snapshot
    texts = docs.select("doc_id", full_text().alias("text"), F.coalesce(in_snapshot, F.lit(False)).alias("old"))
    texts = texts.withColumn("digest", (F.xxhash64("text") if digest is None else digest).cast("long"))
    keyed = saved(texts.select("doc_id", "old", "digest", F.sha2("text", 256).alias("text_sha256")))
    buckets = keyed.count() // BUCKET_DIGESTS + 8
    counts = saved(keyed.groupBy("old", "digest").agg(F.count("*").alias("copies"))
                   .withColumn("bucket", F.pmod("digest", F.lit(buckets))))
    snapshot = build_snapshot(counts.where("old").select("bucket", "digest"))
    incoming = counts.where("not old")
    known = known_digests(incoming, snapshot).select("digest")
    repeated = saved(known.union(counts.where("copies > 1").select("digest")).distinct()
                     .join(counts, "digest").groupBy("digest").agg(F.sum("copies").alias("copies")))
    suspects = attach(keyed, repeated, "digest", "copies").select("doc_id", "digest").distinct()
    # Grouping by the text itself compares bytes; each task first merges the copies it has seen.
    groups = saved(texts.join(suspects, ["doc_id", "digest"]).groupBy("digest", "text")
                   .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                   .where("group_size > 1")
                   .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = attach(keyed, groups, "text_sha256", "group_size")
    single = keyed.join(groups.select("text_sha256"), "text_sha256", "left_anti")
    columns = ["doc_id", "keep_id", "group_size", (F.col("keep_id") == F.col("doc_id")).alias("kept"), "text_sha256"]
    return found.select(*columns).union(
        single.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}).select(*columns))


def documents_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The duplicate group of every document and the document that stays in it."""
    return duplicate_groups(read_documents(spark, source_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that of the greatest doc_id.

    Null texts count as empty, and empty texts equal each other. A null id counts as the least. Of rows with
    the same id and text one stays. An empty table stays empty; further columns may have any names.
    """
    rows = docs.select(F.struct("*").alias("row"), row_id().alias("doc_id"), full_text().alias("text"))
    groups = saved(duplicate_groups(rows).where("group_size > 1").select("doc_id", "text_sha256", "kept"))
    gone = groups.where("not kept").select("doc_id", "text_sha256")
    repeated = saved(groups.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").drop("count"))
    key = ["doc_id", "text_sha256"]
    left = rows.withColumn("text_sha256", F.sha2("text", 256)).drop("text").join(gone, key, "left_anti")
    if repeated.isEmpty():
        return left.select("row.*")
    # Rows that are there more than once are rare, so only they are grouped.
    return (left.join(repeated, key, "left_anti").select("row")
            .union(left.join(repeated, key, "left_semi").dropDuplicates(key).select("row")).select("row.*"))
