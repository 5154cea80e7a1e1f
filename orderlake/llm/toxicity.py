"""Toxicity by a chain of classifiers: each category's model sees the earlier categories' results.

A document's features are its words and their beginnings, hashed. For each category the features that
tell its examples apart are picked and a logistic model is fitted. What earlier models say is an
input of later ones; for training these inputs are predicted out of fold, so that later models learn
from predictions as uncertain as those they will meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import in_small_batches, read_documents
from orderlake.llm.linear import fit_linear, margins, sigmoid

SAMPLE = 4000  # labelled documents that training reads per value of the last category
MOST_FEATURES = 600  # per category
FOLDS = 3
_BITS = 20
_LENGTHS = (4, 5, 6, 7, 8)  # bytes of a word's beginnings
_BASE = 0x9E3779B97F4A7C15
_PIECE = 250_000  # characters


class WordFeatures:
    """Sorted distinct hashes of all words of a whole text, and of their beginnings.

    A word's hash is the sum of its bytes times the powers of their places, moved to place 0; such sums
    over all words of a text are differences of one running sum.
    """

    def __init__(self):
        powers = lambda base: np.r_[np.uint64(1), np.cumprod(np.full(4 * _PIECE, base, np.uint64))]
        self.up, self.down = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))

    def __call__(self, text: str | None) -> np.ndarray:
        found = [np.zeros(0, np.int64)]
        text = text or ""
        for start in range(0, len(text), _PIECE):  # bounds the memory of very long texts
            data = np.frombuffer(text[start:start + _PIECE].lower().encode(), np.uint8)
            running = np.r_[np.uint64(0), np.cumsum(data * self.up[:len(data)], dtype=np.uint64)]
            letter = (data >= 128) | ((data >= 97) & (data <= 122))
            first = np.flatnonzero(letter & ~np.r_[False, letter[:-1]])
            end = np.flatnonzero(letter & ~np.r_[letter[1:], False]) + 1
            for size in (0, *_LENGTHS):  # 0: the whole word; a beginning is shorter than its word
                own = slice(None) if size == 0 else end - first > size
                begin, stop = first[own], end[own] if size == 0 else first[own] + size
                value = (running[stop] - running[begin]) * self.down[begin] + np.uint64(size)
                value = (value ^ value >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
                found.append(np.unique(value >> np.uint64(64 - _BITS)).astype(np.int64))
        return np.unique(np.concatenate(found))


@dataclass
class ChainModel:
    """Per category, in order: its name, picked features (sorted) and weights."""
    links: list[tuple[str, np.ndarray, np.ndarray]]

    def predict(self, features: list[np.ndarray]) -> np.ndarray:
        """Probabilities, one row per document and one column per category."""
        chances = np.zeros((len(features), 0))
        for _, picked, weights in self.links:
            x = np.column_stack([_dense(features, picked), chances])
            chances = np.column_stack([chances, sigmoid(margins(x, weights))])
        return chances


def _dense(features: list[np.ndarray], picked: np.ndarray) -> np.ndarray:
    x = np.zeros((len(features), len(picked)), np.float32)
    if len(picked):
        row = np.repeat(np.arange(len(features)), [len(f) for f in features])
        flat = np.concatenate([np.zeros(0, np.int64), *features])
        at = np.minimum(np.searchsorted(picked, flat), len(picked) - 1)
        hit = picked[at] == flat
        x[row[hit], at[hit]] = 1
    return x


def _pick(features: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """The features whose share among examples differs most from that among the others."""
    count = lambda rows: np.bincount(np.concatenate([np.zeros(0, np.int64), *rows]), minlength=1 << _BITS)
    yes = count([f for f, v in zip(features, y) if v]) / max(y.sum(), 1)
    no = count([f for f, v in zip(features, y) if not v]) / max((~y).sum(), 1)
    gap = np.abs(yes - no) / np.sqrt(yes + no + 3 / len(y))
    best = np.argpartition(-gap, MOST_FEATURES)[:MOST_FEATURES]
    return np.sort(best[gap[best] > 0])


def fit_chain(features: list[np.ndarray], labels: dict[str, np.ndarray], folds: int = FOLDS) -> ChainModel:
    """The chain over ``labels`` (category: booleans per document), in their order."""
    links, seen = [], np.zeros((len(features), 0))
    fold = np.arange(len(features)) % folds
    for name, y in labels.items():
        def fit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            own = [features[i] for i in rows]
            picked = _pick(own, y[rows])
            return picked, fit_linear(np.column_stack([_dense(own, picked), seen[rows]]), y[rows], "logistic", steps=300)

        links.append((name, *fit(np.arange(len(features)))))
        held = np.zeros(len(features))
        for k in range(folds):
            rows = np.flatnonzero(fold == k)
            picked, weights = fit(np.flatnonzero(fold != k))
            held[rows] = sigmoid(margins(np.column_stack([_dense([features[i] for i in rows], picked), seen[rows]]), weights))
        seen = np.column_stack([seen, held])
    return ChainModel(links)


def _train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int) -> ChainModel | None:
    """``labels``: doc_id and a boolean per category. Reads at most ``sample`` documents of each
    value of the last category, chosen by hash."""
    last = F.col(categories[-1])
    order = F.xxhash64("doc_id")
    chosen = labels.where(last).orderBy(order).limit(sample).union(labels.where(~last).orderBy(order).limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_features = WordFeatures()
        for batch in batches:
            found = [word_features(t.as_py()).astype(np.int32).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *batch.columns[1:]], ["x", *categories])

    types = "".join(f", `{c}` boolean" for c in categories)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", *categories)
            .mapInArrow(run, "x binary" + types).toArrow().to_pydict())
    if not rows["x"]:
        return None
    features = [np.frombuffer(x, np.int32).astype(np.int64) for x in rows["x"]]
    return fit_chain(features, {c: np.array(rows[c], bool) for c in categories})


def classify_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
                   sample: int = SAMPLE) -> DataFrame:
    """One row per row of ``docs``: doc_id and the probability ``p_<category>`` of each category.

    ``labels`` has doc_id and a boolean column per category; rows with a null are not learned from.
    Categories are predicted in the given order. A null or empty text has no features and gets the
    models' constants; without any label all probabilities are 0. Other columns are ignored.
    """
    labels = labels.select("doc_id", *categories).dropna()
    model = _train(docs, labels, categories, sample)
    names = [f"p_{c}" for c in categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_features = WordFeatures()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                features = [word_features(t.as_py()) for t in part.column(1)]
                chances = model.predict(features) if model else np.zeros((len(features), len(names)))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, chances.T)], ["doc_id", *names])

    return (in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long" + "".join(f", `{n}` double" for n in names)))


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` scored by the chain of the categories that ``labels`` (quality, toxic) distinguishes:
    poor quality first, then toxicity. Adds ``toxic``: whether its probability exceeds ``threshold``."""
    yes = lambda name, value: F.col(name) == value
    marked = labels.select("doc_id", yes("quality", 0).alias("poor"), yes("toxic", 1).alias("toxic"))
    return classify_chain(docs, marked, ["poor", "toxic"]).withColumn("toxic", F.col("p_toxic") > threshold)


def documents_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability and verdict of toxicity for every document."""
    return toxic_documents(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))
