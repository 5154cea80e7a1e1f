"""Scoring texts with a hierarchical Pitman-Yor language model.

Every context is a restaurant where words sit at tables. A context is the whole word before. Its
parent is the restaurant of that word's last three bytes, whose parent is that of its last two bytes,
whose parent in turn is that of all words. Each table is a customer of the parent restaurant, so
contexts that share a parent share what they know of rare words. Seatings are sampled by Gibbs sweeps
in which all customers of a word leave and sit down again, given the other words' tables; scores use
the predictive probabilities averaged over several seatings.

The work is spread by word. Blocks of texts send their distinct pairs of word and context to the
word's bucket. It merges them once, and keeps for every block only which of the merged pairs it asked
about. From then on the bucket seats its words and answers the blocks, which add up their texts' scores.
No word and no context gathers more than one entry per block. Contexts grow with the vocabulary, so each
has a home bucket that adds up its tables over all words and tells the buckets that need them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import doc_bucket, in_small_batches, read_documents
from orderlake.session import checkpoint_root, new_run_id

BLOCK_TOKENS = 1_500_000
BUCKET_DOCUMENTS = 4_000  # documents of the table per bucket of words
SWEEPS, SAMPLES = 2, 3  # Gibbs sweeps over all words, and seatings that scores average over
DISCOUNT, STRENGTH = 0.8, 1.0
ENDINGS = 3, 2, 0  # bytes of the word before that the parents of its restaurant go by, up to the root
_END = b""  # no word is empty, so this stands for the end of a text


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder; later reads load only the columns they use.

    What was shuffled for it is as large as the result, so it is removed once the result is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/orderlake/language-model-{new_run_id()}"
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def _contexts(words: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """The restaurant that each word opens for the word after it: 40 bits of hash, then its ending."""
    endings = np.array([int.from_bytes(w[-3:], "big") for w in words], np.uint64)
    return hashes >> np.uint64(24) << np.uint64(24) | endings


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed: rising ones as steps, and all with their high bytes apart."""
    values = np.asarray(values).astype(np.uint64)
    rising = bool((values[1:] >= values[:-1]).all())
    if rising:
        values = np.diff(values, prepend=np.uint64(0))
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return bytes([rising, values.itemsize]) + len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    rising, width, size = data[0], data[1], int.from_bytes(data[2:6], "little")
    places = np.frombuffer(pa.decompress(data[6:], size, "zstd"), np.uint8).reshape(width, size // width)
    values = np.ascontiguousarray(places.T).view(f"u{width}").ravel()
    return (np.cumsum(values, dtype=np.uint64) if rising else values).astype(kind)


def _joined(column: pd.Series, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpacked(data, kind) for data in column)])


def _block_rows(block: int, keys: list, learned: list[bool], tokens: np.ndarray, sizes: list[int],
                words: list[bytes], buckets: int) -> list[dict]:
    """A block's texts (bucket below 0) and its messages: one row per bucket of words that it needs."""
    hashes = _hashes(words)
    contexts, context = np.unique(_contexts(words, hashes), return_inverse=True)
    home = (hashes % np.uint64(buckets)).astype(np.int64)
    rank = np.empty(len(words), np.int64)  # words ordered by bucket and hash
    order = np.lexsort((hashes, home))
    rank[order] = np.arange(len(words))
    first = np.cumsum([0, *sizes[:-1]])
    before = np.r_[0, context[tokens[:-1]]]
    before[first] = context[words.index(_END)]
    pairs, which = np.unique(rank[tokens] * len(contexts) + before, return_inverse=True)
    seen = np.bincount(which[np.repeat(np.array(learned), sizes)], minlength=len(pairs))
    text = np.repeat(np.arange(len(sizes)), sizes)
    rows = [{"block": block, "bucket": -1 - block % buckets, "ids": np.array(keys, np.int64).tobytes(),
             "sizes": _packed(sizes), "tokens": _packed(np.sort(text * len(pairs) + which))}]
    word, before = np.divmod(pairs, len(contexts))
    ends = np.searchsorted(home[order[word]], np.arange(buckets + 1))
    for bucket in np.flatnonzero(np.diff(ends)).tolist():
        own = slice(ends[bucket], ends[bucket + 1])
        names, name = np.unique(word[own], return_inverse=True)
        there, place = np.unique(before[own], return_inverse=True)
        rows.append({"block": block, "bucket": bucket, "words": _packed(hashes[order[names]]),
                     "contexts": _packed(contexts[there]), "pairs": _packed(name * len(there) + place),
                     "seen": _packed(seen[own])})
    return rows


_BLOCK_SCHEMA = ("block long, bucket int, ids binary, sizes binary, tokens binary, "
                 "words binary, contexts binary, pairs binary, seen binary")


def split_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` (doc_id, text, learn) as blocks and messages; see ``_block_rows``."""
    names = [c.split()[0] for c in _BLOCK_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 7]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def start():
            return [], [], [], [], defaultdict(count().__next__)

        def flush() -> Iterator[pa.RecordBatch]:
            rows = _block_rows(next(blocks), keys, learned, np.concatenate(tokens), sizes, list(number), buckets)
            yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds)], names)

        blocks = count(TaskContext.get().partitionId() * ((1 << 20) + 1))  # no two tasks share a number
        keys, learned, tokens, sizes, number = start()
        total = 0
        for batch in batches:
            for key, text, learn in zip(*batch.columns):
                words = (text.as_py() or "").encode().lower().split()
                words.append(_END)
                tokens.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                keys.append(key.as_py())
                learned.append(bool(learn.as_py()))
                sizes.append(len(words))
                total += len(words)
                if total >= BLOCK_TOKENS:
                    yield from flush()
                    keys, learned, tokens, sizes, number = start()
                    total = 0
        if keys:
            yield from flush()

    return in_small_batches(docs).select("doc_id", "text", "learn").mapInArrow(run, _BLOCK_SCHEMA)


_MERGED_SCHEMA = ("block long, bucket int, ids binary, sizes binary, tokens binary, "
                  "contexts binary, pairs binary, total binary, asked binary")


def merge_messages(rows: DataFrame) -> DataFrame:
    """Per bucket one row with its contexts, its distinct pairs and how often training texts have them,
    and one row per block with the places of the pairs that it asked about. Texts stay as they are."""
    names = [c.split()[0] for c in _MERGED_SCHEMA.split(", ")]

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] < 0:
            return rows.assign(total=None, asked=None)[names]
        words, contexts = ([_unpacked(data, np.uint64) for data in rows[name]] for name in ("words", "contexts"))
        word = np.unique(np.concatenate(words), return_inverse=True)[1]
        known, context = np.unique(np.concatenate(contexts), return_inverse=True)
        word, context = (np.split(of, np.cumsum([len(p) for p in parts])[:-1])
                         for of, parts in ((word, words), (context, contexts)))
        pairs = []
        for data, w, c in zip(rows["pairs"], word, context):
            name, place = np.divmod(_unpacked(data), len(c))
            pairs.append(w[name] * len(known) + c[place])
        merged, which = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.bincount(which, _joined(rows["seen"]), len(merged))
        asked = np.split(which, np.cumsum([len(p) for p in pairs])[:-1])
        found = [{"bucket": rows["bucket"].iloc[0], "contexts": _packed(known), "pairs": _packed(merged),
                  "total": _packed(total)}]
        found += [{"block": block, "bucket": rows["bucket"].iloc[0], "asked": _packed(a)}
                  for block, a in zip(rows["block"], asked)]
        return pd.DataFrame([{n: row.get(n) for n in names} for row in found]).astype({"block": "Int64"})

    return rows.groupBy("bucket").applyInPandas(merge, _MERGED_SCHEMA)


def seat(customers: np.ndarray, opening: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sampled number of tables for words with so many ``customers``.

    ``opening`` is the weight of a new table. Customers sit down one by one at first, and later in
    groups of an eighth of those seated, within which the odds of a new table stay the same.
    """
    tables = (customers > 0).astype(np.int64)
    left = np.flatnonzero(customers > 1)
    seated = 1
    while len(left):
        group = np.minimum(max(1, seated // 8), customers[left] - seated)
        chance = opening[left] / (opening[left] + seated - DISCOUNT * tables[left])
        tables[left] += rng.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 8)
        left = left[customers[left] > seated]
    return tables


@dataclass
class Totals:
    """Training tokens and distinct words, and the restaurants of each of ``ENDINGS``: their endings
    in order, customers and tables."""
    tokens: int
    words: int
    parents: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def find(self, level: int, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Customers and tables of the restaurants of ``endings``; unknown ones are empty."""
        known, customers, tables = self.parents[level]
        if not len(known):
            return np.zeros(len(endings)), np.zeros(len(endings))
        at = np.minimum(np.searchsorted(known, endings), len(known) - 1)
        return customers[at] * (known[at] == endings), tables[at] * (known[at] == endings)


class Seating:
    """The tables of one bucket's words in all restaurants, and the probabilities that follow.

    Lists go from the contexts up to the root. ``rows`` are the bucket's merged pairs and, once there are
    ``totals``, the answers of its contexts' homes.
    """

    def __init__(self, rows: pd.DataFrame, totals: Totals | None, seed: int):
        row = next(rows[rows["pairs"].notna()].itertuples())
        self.rng = np.random.default_rng(seed + row.bucket)
        self.restaurants = [_unpacked(row.contexts, np.uint64)]
        self.pairs, self.seen = _unpacked(row.pairs), _unpacked(row.total)  # with those of no training text
        self.total = self.seen[self.seen > 0]
        self.keys = [self.pairs[self.seen > 0]]
        self.words = np.count_nonzero(np.diff(self.keys[0] // len(self.restaurants[0]), prepend=-1))
        self.up = []  # the place of each restaurant's parent
        for size in ENDINGS:
            endings, up = np.unique(self.restaurants[-1] & np.uint64((1 << 8 * size) - 1), return_inverse=True)
            self.restaurants.append(endings)
            self.up.append(up)
        self.group = []  # the place of each pair's word in the parent restaurant
        for up, below, above in zip(self.up, self.restaurants, self.restaurants[1:]):
            word, place = np.divmod(self.keys[-1], len(below))
            keys, group = np.unique(word * len(above) + up[place], return_inverse=True)
            self.keys.append(keys)
            self.group.append(group)
        self.place = [keys % len(r) for keys, r in zip(self.keys, self.restaurants)]
        # To begin with, every word has one table wherever it occurs.
        self.tables = [np.ones(len(keys), np.int64) for keys in self.keys]
        if totals:
            homes = rows[rows["home"].notna()].sort_values("home")
            sums = [(_joined(homes["customers"]), _joined(homes["tables"])),
                    *(totals.find(level, r) for level, r in enumerate(self.restaurants[1:]))]
            self.room = [STRENGTH + customers for customers, _ in sums]
            self.new_table = [STRENGTH + DISCOUNT * tables for _, tables in sums]
            self.any_word = 1 / (totals.words + 1)
            self._predict()

    def guests(self, level: int) -> np.ndarray:
        """Customers of each word in each restaurant: its tokens, or its tables one level below."""
        if level == 0:
            return self.total
        return np.bincount(self.group[level - 1], self.tables[level - 1], len(self.keys[level])).astype(np.int64)

    def _above(self, level: int) -> np.ndarray | float:
        return self.chance[level + 1][self.group[level]] if level < len(ENDINGS) else self.any_word

    def _predict(self) -> None:
        self.chance = [np.zeros(0)] * len(self.keys)
        for level in reversed(range(len(self.keys))):
            place = self.place[level]
            self.chance[level] = ((self.guests(level) - DISCOUNT * self.tables[level]
                                   + self.new_table[level][place] * self._above(level)) / self.room[level][place])

    def sweep(self) -> None:
        """All customers leave and sit down again, from the narrowest contexts up to the root."""
        for level, place in enumerate(self.place):
            self.tables[level] = seat(self.guests(level), self.new_table[level][place] * self._above(level), self.rng)
        self._predict()

    def probability(self, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Of words after contexts, both by their places here; the words may be unknown."""
        places = [context]
        for up in self.up:
            places.append(up[places[-1]])
        chance = np.full(len(word), self.any_word)
        for level in reversed(range(len(self.keys))):
            place, keys = places[level], self.keys[level]
            chance = chance * self.new_table[level][place] / self.room[level][place]
            if len(keys):
                wanted = word * len(self.restaurants[level]) + place
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                chance = np.where(keys[at] == wanted, self.chance[level][at], chance)
        return chance


_SUMS_SCHEMA = "bucket int, home int, level int, restaurants binary, customers binary, tables binary"


def _sums(seating: Seating, bucket: int, buckets: int) -> pd.DataFrame:
    """One bucket's customers and tables in all restaurants, for the restaurants' homes.

    The last level has the training tokens as customers and their distinct words as tables.
    """
    found = []
    for level, (restaurants, place) in enumerate(zip(seating.restaurants, seating.place)):
        customers = np.bincount(place, seating.guests(level), len(restaurants))
        tables = np.bincount(place, seating.tables[level], len(restaurants))
        start, bits = (restaurants, 8 * ENDINGS[level - 1]) if level else (restaurants >> np.uint64(24), 40)
        home = start * np.uint64(buckets) >> np.uint64(bits)  # rises with the restaurant
        ends = np.searchsorted(home, np.arange(buckets + 1).astype(np.uint64))
        for k in np.flatnonzero(np.diff(ends)).tolist():
            own = slice(ends[k], ends[k + 1])
            found.append((bucket, k, level, _packed(restaurants[own]), _packed(customers[own]), _packed(tables[own])))
    found.append((bucket, 0, len(ENDINGS) + 1, _packed([0]), _packed([seating.total.sum()]), _packed([seating.words])))
    return pd.DataFrame(found, columns=[c.split()[0] for c in _SUMS_SCHEMA.split(", ")])


def _add_tables(rows: pd.DataFrame) -> pd.DataFrame:
    """At a home: sums over all buckets. Those of contexts are for each bucket in its own order."""
    found = []
    for level, own in rows.groupby("level"):
        asked = [_unpacked(data, np.uint64) for data in own["restaurants"]]
        restaurants, place = np.unique(np.concatenate(asked), return_inverse=True)
        customers, tables = (np.bincount(place, _joined(own[name])).astype(np.int64) for name in ("customers", "tables"))
        if level:
            found.append((-1, own["home"].iloc[0], level, _packed(restaurants), _packed(customers), _packed(tables)))
        else:
            parts = np.split(place, np.cumsum([len(a) for a in asked])[:-1])
            found += [(bucket, home, level, None, _packed(customers[p]), _packed(tables[p]))
                      for bucket, home, p in zip(own["bucket"], own["home"], parts)]
    return pd.DataFrame(found, columns=rows.columns)


def _sum_tables(sums: DataFrame) -> tuple[Totals, DataFrame]:
    """Totals over all buckets: endings, which are few, for the driver, and contexts for the buckets."""
    added = _stored(sums.groupBy("home").applyInPandas(_add_tables, _SUMS_SCHEMA))
    found = added.where("level > 0").orderBy("level", "home").toPandas()
    levels = [found[found["level"] == n] for n in range(1, len(ENDINGS) + 2)]
    *parents, (_, tokens, words) = [(_joined(rows["restaurants"], np.uint64), _joined(rows["customers"]),
                                     _joined(rows["tables"])) for rows in levels]
    contexts = added.where("level = 0").select("bucket", "home", "customers", "tables")
    return Totals(int(tokens.sum()), int(words.sum()), parents), contexts


def _swept(state: DataFrame, totals: Totals, seed: int, buckets: int) -> DataFrame:
    """The sums of every bucket after one more sweep."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        seating = Seating(rows, totals, seed)
        seating.sweep()
        return _sums(seating, rows["bucket"].iloc[0], buckets)

    return state.groupBy("bucket").applyInPandas(run, _SUMS_SCHEMA)


def score_texts(docs: DataFrame, learn: Column, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Words are parted by ASCII white space, A to Z count as lower case, and the end of a text is a token.
    The model learns from rows where ``learn`` holds. ``score`` is the text's log10 probability under
    the model, ``base_score`` that under add-one smoothed word counts, and ``n_known`` counts tokens
    seen in training. A null text counts as empty: only its end is scored. An empty table gives no
    rows; other columns are ignored. With nothing to learn from, all scores are 0. Give ``docs`` that
    have their rows in the same order whenever a task reads them again, such as stored ones.
    """
    buckets = docs.count() // BUCKET_DOCUMENTS + 8
    rows = _stored(merge_messages(split_blocks(docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn")), buckets)))
    counts = rows.where("pairs is not null").select("bucket", "contexts", "pairs", "total")

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i, bucket in enumerate(rows["bucket"]):
                yield _sums(Seating(rows.iloc[i:i + 1], None, seed), bucket, buckets)

    totals, contexts = _sum_tables(counts.mapInPandas(begin, _SUMS_SCHEMA))
    for number in range(1, SWEEPS + 1):
        state = counts.unionByName(contexts, allowMissingColumns=True)
        totals, contexts = _sum_tables(_swept(state, totals, seed + 7919 * number, buckets))
    tokens = totals.tokens

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        """For every pair that a block asked about: its log10 probability and the word's count."""
        seating = Seating(rows, totals, seed)
        word, context = np.divmod(seating.pairs, len(seating.restaurants[0]))
        known = np.bincount(word, seating.seen)
        new = seating.seen == 0
        chance = np.zeros(len(word))
        for _ in range(SAMPLES):
            seating.sweep()
            chance[~new] += seating.chance[0] / SAMPLES
            chance[new] += seating.probability(word[new], context[new]) / SAMPLES
        chance = np.log10(chance).astype(np.float32).view(np.uint32)
        blocks = rows[rows["asked"].notna()]
        asked = [_unpacked(data) for data in blocks["asked"]]
        return pd.DataFrame({"block": blocks["block"].astype("int64"), "bucket": blocks["bucket"],
                             "chance": [_packed(chance[a]) for a in asked],
                             "count": [_packed(known[word[a]]) for a in asked]})

    state = (rows.where("bucket >= 0").select("block", "bucket", "contexts", "pairs", "total", "asked")
             .unionByName(contexts, allowMissingColumns=True))
    answers = _stored(state.groupBy("bucket")
                      .applyInPandas(answer, "block long, bucket int, chance binary, count binary"))

    def add_up(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("bucket")
        chance, seen = _joined(answers["chance"], np.uint32).view(np.float32), _joined(answers["count"])
        row = next(block.itertuples())
        text, pair = np.divmod(_unpacked(row.tokens), len(chance))
        keys = np.frombuffer(row.ids, np.int64)
        add = lambda values: np.bincount(text, values[pair], len(keys))
        base = np.log10((seen + 1.0) / (tokens + totals.words + 1.0))
        learned = float(tokens > 0)
        return pd.DataFrame({"doc_id": keys, "n_tokens": _unpacked(row.sizes),
                             "n_known": add((seen > 0).astype(float)).astype(np.int64), "train_tokens": tokens,
                             "base_score": add(base) * learned, "score": add(chance.astype(float)) * learned})

    return (rows.where("bucket < 0").select("block", "ids", "sizes", "tokens").groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInPandas(add_up, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                   "base_score double, score double"))


def documents_scored(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of them."""
    held_out = doc_bucket("doc_id", 7) == 2
    found = score_texts(read_documents(spark, source_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
