"""Near-duplicate detection by SimHash fingerprints that differ in few bits.

Fingerprints meet in the middle: every fingerprint emits all variants within half the radius, and
two that emit the same variant are candidates. Half of a radius of 3 is 1 for one side and 2 for the
other. To spare the many 2-bit variants, the 64 bits are cut into three blocks and each block is
masked in turn: of three differing bits at least one lies in some block, so with that block masked
at most two are left and variants of a single bit meet. Within such a meeting place the masked bits
are compared in the same way, and every link is verified on the whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import attach, in_small_batches, read_documents, row_id, saved
from orderlake.llm.components import components, local_forest

SHINGLE_WORDS = 3
MAX_BITS = 3
_BLOCKS = (range(0, 21), range(21, 42), range(42, 64))
_PIECE = 100_000
_MEMBERS = 2_000


def _mask(bits) -> np.uint64:
    return np.uint64(sum(1 << i for i in bits))


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of the text's word shingles (lower-cased A to Z); 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width
                else [b" ".join(words)])
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _PIECE):  # bounds the memory of very long texts
        counts += np.unpackbits(hashes[start:start + _PIECE], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long, the 64 bits as a signed number) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def variants(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each masked block, the rest of every fingerprint and all its one-bit variants.

    Returns the places (variant, with the block's number in the masked bits) and who emitted them.
    """
    places, owners = [], np.arange(len(prints))
    for number, block in enumerate(_BLOCKS):
        rest = prints & ~_mask(block) | np.uint64(number << block[0])
        flips = [np.uint64(0), *(np.uint64(1 << i) for i in range(64) if i not in block)]
        places += [rest ^ flip for flip in flips]
    return np.concatenate(places), np.tile(owners, len(places))


def links(places: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Verified links between the fingerprints that share a place (sorted by place).

    A fingerprint reaches a point at the cost of the bits it must change. Per point, all are linked
    to one that reaches it most cheaply, so the number of links stays linear, and two within
    ``MAX_BITS`` always share a point whose cheapest visitor is linked to both.
    """
    same = places[1:] == places[:-1]
    shared = np.r_[same, False] | np.r_[False, same]
    places, prints = places[shared], prints[shared]
    firsts, seconds = [], []
    for number, block in enumerate(_BLOCKS):
        mask = _mask(block)
        own = (places & mask) == np.uint64(number << block[0])
        place, one = places[own], prints[own]
        cost = ((one ^ place) & ~mask != 0).astype(np.int8)
        bits = [np.uint64(1 << i) for i in block]
        steps = [(0, np.uint64(0)), *((1, b) for b in bits), *((2, a | b) for a, b in combinations(bits, 2))]
        # A place's points are kept apart by sorting on both the place and the masked bits.
        point, base, who, spent = [], [], [], []
        for changed, flip in steps:
            near = cost + changed <= 2
            point.append((one[near] ^ flip) & mask)
            base.append(place[near])
            who.append(one[near])
            spent.append(cost[near] + changed)
        point, base, who, spent = (np.concatenate(x) for x in (point, base, who, spent))
        if not len(who):
            continue
        order = np.lexsort((who, spent, point, base))
        point, base, who = point[order], base[order], who[order]
        new = np.r_[True, (point[1:] != point[:-1]) | (base[1:] != base[:-1])]
        centre = who[np.maximum.accumulate(np.where(new, np.arange(len(who)), 0))]
        close = (centre != who) & (np.bitwise_count(centre ^ who) <= MAX_BITS)
        firsts.append(who[close])
        seconds.append(centre[close])
    if not firsts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return np.concatenate(firsts), np.concatenate(seconds)


def near_links(prints: DataFrame) -> DataFrame:
    """Links a, b that connect all fingerprints (column fingerprint, distinct) within 3 bits."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_own = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(all_own), 2000):
                own = all_own[start:start + 2000]
                places, owners = variants(own)
                yield pa.RecordBatch.from_arrays([pa.array(places.view(np.int64)),
                                                  pa.array(own[owners].view(np.int64))], ["place", "fingerprint"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by place; the last place of a batch may go on in the next one."""
        rest = np.zeros((2, 0), np.int64)

        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            start = 0
            while start < rows.shape[1]:  # in small pieces of whole places, as each member has many points
                end = int(np.searchsorted(rows[0], rows[0, min(start + _MEMBERS, rows.shape[1]) - 1], "right"))
                a, b = local_forest(*links(*rows[:, start:end].view(np.uint64)))
                start = end
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            whole = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            rest = rows[:, whole:]
            yield from found(rows[:, :whole])
        yield from found(rest)

    return (prints.select("fingerprint").mapInArrow(emit, "place long, fingerprint long")
            .repartition("place").sortWithinPartitions("place").mapInArrow(meet, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most 3 bits are linked, and ``component_id`` is the
    least doc_id that links reach. Null and blank texts have fingerprint zero and are linked like
    any other; texts of fewer words than a shingle count as one shingle. An empty table gives no
    rows; columns other than doc_id (unique, not null) and text are ignored.
    """
    rows = saved(fingerprints(docs, width))
    heads = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("head"), F.count("*").alias("copies")))
    edges = near_links(heads).distinct()
    head_of = lambda name: heads.select(F.col("fingerprint").alias(name), F.col("head").alias(f"{name}_head"))
    edges = edges.join(head_of("a"), "a").join(head_of("b"), "b")
    found = components(edges.select(F.col("a_head").alias("a"), F.col("b_head").alias("b")))
    named = saved(heads.join(found, heads["head"] == found["node"], "left")
                  .select("fingerprint", "copies", F.coalesce("component", "head").alias("component_id")))
    return (attach(rows, named, "fingerprint", "copies")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def documents_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, source_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with one document, that of the least id, of each near-duplicate group.

    Null and blank texts are near each other. A null id counts as the least. Rows with the same id are one
    document: they stay or go together. An empty table stays empty; further columns may have any names.
    """
    rows = docs.select(F.struct("*").alias("row"), row_id().alias("doc_id"))
    gone = near_duplicates(docs.select(row_id().alias("doc_id"), "text")).where("doc_id != component_id").select("doc_id")
    return rows.join(gone, "doc_id", "left_anti").select("row.*")
