"""Balanced sharding of texts with the Karmarkar-Karp differencing method.

Equal texts form an indivisible group. A partial partition deals some groups into one bin per shard;
the two partial partitions with the largest spread between their fullest and emptiest bin are
combined again and again, one ordered from full to empty, the other from empty to full. Buckets of
groups are differenced in parallel, then the buckets' partial partitions are differenced in turn.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import attach, full_text, read_documents, saved

# Groups that one task differences, and documents that one task numbers.
BUCKET_GROUPS = 50_000


def difference(parts: np.ndarray) -> np.ndarray:
    """Final bin of every bin of every partial partition in ``parts`` (partitions x bins, sizes)."""
    n, k = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    sums = list(np.take_along_axis(parts, order, axis=1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        turn = np.argsort(-both, kind="stable")
        both = both[turn]
        merges.append((a, b, turn))
        sums[a] = sums[b] = None
        sums.append(both)
        heapq.heappush(heap, (int(both[-1] - both[0]), len(sums) - 1))
    bins = np.zeros((len(sums), k), np.int32)
    if len(sums):
        bins[-1] = np.arange(k)
    for node in range(len(merges) - 1, -1, -1):
        a, b, turn = merges[node]
        bins[a, turn] = bins[n + node]
        bins[b] = bins[a][::-1]
    final = np.empty((n, k), np.int32)
    np.put_along_axis(final, order, bins[:n], axis=1)
    return final


def assign_groups(groups: DataFrame, shards: int) -> DataFrame:
    """A ``shard`` for every row of ``groups`` (group_key, distinct; bytes; copies: all long)."""
    buckets = groups.count() // BUCKET_GROUPS + 1

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("group_key", ignore_index=True)
        parts = np.zeros((len(rows), shards), np.int64)
        parts[:, 0] = rows["bytes"]
        return rows.assign(bin=difference(parts)[:, 0])

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        table = (rows.pivot(index="bucket", columns="bin", values="bytes")
                 .reindex(columns=range(shards)).fillna(0).sort_index())
        final = difference(table.to_numpy().astype(np.int64))
        return pd.DataFrame({"bucket": np.repeat(table.index.to_numpy(), shards),
                             "bin": np.tile(np.arange(shards), len(table)), "shard": final.ravel()})

    dealt = saved(groups.withColumn("bucket", F.pmod(F.xxhash64("group_key"), F.lit(buckets)))
                  .groupBy("bucket")
                  .applyInPandas(deal, "group_key long, bytes long, copies long, bucket long, bin int"))
    # One row per bucket and bin: a few numbers for every 50,000 groups, which one task combines.
    final = (dealt.groupBy("bucket", "bin").agg(F.sum("bytes").alias("bytes"))
             .groupBy().applyInPandas(combine, "bucket long, bin int, shard int"))
    return dealt.join(final, ["bucket", "bin"]).drop("bucket", "bin")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 length plus 1, and the shards' total sizes are near equal (law
    ``bytes``) as far as indivisible groups of equal texts allow. ``slot`` numbers a shard's
    documents from 0 without gaps. A null text counts as empty. Adding a shard deals everything
    anew, so ``grown_shard`` is null. An empty table gives no rows; other columns are ignored.
    """
    text = full_text()
    sized = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64(text).alias("group_key")))
    groups = sized.groupBy("group_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"))
    placed = assign_groups(saved(groups), shards).drop("bytes")
    # Slots: documents are numbered within chunks of ids, and chunks follow each other.
    chunks = sized.count() // BUCKET_GROUPS + 8
    rows = saved(attach(sized, saved(placed), "group_key", "copies")
                 .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks))))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id")) - 1
    return (rows.withColumn("within", within).join(starts, ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("within")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def documents_sharded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal bytes."""
    return shard_documents(read_documents(spark, source_dir))
