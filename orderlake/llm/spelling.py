"""Spelling variants: frequent words one edit away from a much more frequent one.

How often a word uses each letter is a point in space, and one edit moves it by at most one letter more
and one letter less. A k-d tree over these points finds the few words that near, per pair of lengths,
and the order of letters decides. The tree's upper levels, learned from a sample of the words, deal
them to cells; each cell's part of the tree is built and searched in a task of its own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import full_text, in_small_batches, read_documents, saved

SHORTEST, RAREST = 6, 5  # letters and occurrences of the words that are compared
FORM_RATIO = 5  # how many times more frequent a word's form is
TYPO_RATE = 199  # one in so many words of a document loses a letter
CELL_WORDS, SAMPLE = 20_000, 200_000
_LEAF = 32  # words compared one by one
_RUN = re.compile("[a-zÀ-ÿ]+")
_NO_RUN = re.compile("[^A-Za-zÀ-ÿ]")
_PIECE = 1_000_000  # characters searched, and words counted, at a time
# Letters are a to z and U+00C0 to U+00FF, all of which Latin-1 stores in one byte.
_DIMENSION = np.r_[np.zeros(97, np.int64), np.arange(26), np.zeros(69, np.int64), np.arange(26, 90)]


# Words and how often they occur ------------------------------------------------------------

def with_typo(word: str, seed: int, rate: int = TYPO_RATE) -> str:
    """``word`` without one letter if ``rate`` divides the CRC-32 of its bytes, begun at ``seed``."""
    h = zlib.crc32(word.encode(), seed)
    if h % rate:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1:]


def runs_of_letters(text: str) -> Counter[str]:
    """The runs of letters of a text with A to Z in lower case, and their numbers."""
    found: Counter[str] = Counter()
    start = 0
    while start < len(text):
        stop = _NO_RUN.search(text, start + _PIECE)
        end = stop.start() if stop else len(text)
        found.update(_RUN.findall(text[start:end].encode().lower().decode()))
        start = end
    return found


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``n``: the words of all texts with at least ``SHORTEST`` letters and ``RAREST``
    occurrences, after the typos of ``with_typo``, which depend on the document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                seed = zlib.crc32(f"{doc_id.as_py()}:".encode())
                for word, n in runs_of_letters(text.as_py()).items():
                    if len(word) >= SHORTEST:
                        total[with_typo(word, seed)] += n
                if len(total) > _PIECE:
                    yield counted()
                    total.clear()
        yield counted()

    return (in_small_batches(docs).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), full_text())
            .mapInArrow(run, "word string, n long").where(F.length("word") >= SHORTEST)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST))


# The k-d tree --------------------------------------------------------------------------------

def letters(words: np.ndarray) -> np.ndarray:
    """Words of one length as a matrix of bytes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each word uses each of the 90 letters."""
    data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * 90 + _DIMENSION[data], minlength=len(words) * 90).reshape(-1, 90).astype(np.int32)


def _cut(counts: np.ndarray) -> tuple[int, int] | None:
    """A letter and its greatest count on the lower side that halve the points best, if any do."""
    if len(counts) < 2:
        return None
    letter = int(counts.var(axis=0).argmax())
    values = np.sort(counts[:, letter])
    if values[0] == values[-1]:
        return None
    middle = values[len(values) // 2]
    # Equal counts stay together, on the side that keeps the halves more even.
    below, upto = np.searchsorted(values, [middle, middle + 1])
    return letter, int(middle - 1 if below and below >= len(values) - upto else min(middle, values[-1] - 1))


@dataclass
class Reach:
    """Queries on their way down a tree: rows, and how many letters each may still gain and lose to
    enter the box ahead."""
    rows: np.ndarray
    gain: np.ndarray
    lose: np.ndarray
    least: dict[int, int] = field(default_factory=dict)  # bounds of the box, where it has any
    most: dict[int, int] = field(default_factory=dict)

    def into(self, counts: np.ndarray, letter: int, limit: int, upper: bool) -> "Reach":
        """Those that reach the side where ``letter`` occurs more than (``upper``) or up to ``limit``."""
        own = counts[self.rows, letter]
        if upper:
            left = self.gain - np.maximum(limit + 1 - own, 0) + np.maximum(self.least.get(letter, 0) - own, 0)
            keep = left >= 0
            return Reach(self.rows[keep], left[keep], self.lose[keep], self.least | {letter: limit + 1}, self.most)
        left = self.lose - np.maximum(own - limit, 0)
        if letter in self.most:
            left += np.maximum(own - self.most[letter], 0)
        keep = left >= 0
        return Reach(self.rows[keep], self.gain[keep], left[keep], self.least, self.most | {letter: limit})


def _start(n: int, gain: int, lose: int) -> Reach:
    return Reach(np.arange(n), np.full(n, gain, np.int32), np.full(n, lose, np.int32))


@dataclass
class Cells:
    """The upper levels of a tree: nested (letter, limit, low side, high side), a number at each cell."""
    tree: tuple | int = 0
    number: int = 1

    @staticmethod
    def learn(counts: np.ndarray, most: float) -> "Cells":
        """Cuts the sampled points until no cell has more than ``most`` of them."""
        cells = Cells(0, 0)

        def grow(rows: np.ndarray) -> tuple | int:
            cut = _cut(counts[rows]) if len(rows) > most else None
            if cut is None:
                cells.number += 1
                return cells.number - 1
            low = counts[rows, cut[0]] <= cut[1]
            return *cut, grow(rows[low]), grow(rows[~low])

        cells.tree = grow(np.arange(len(counts)))
        return cells

    def find(self, counts: np.ndarray, gain: int = 0, lose: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the cells they reach by gaining and losing so many letters."""
        rows, cells = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        stack = [(self.tree, _start(len(counts), gain, lose))]
        while stack:
            node, reach = stack.pop()
            if isinstance(node, tuple):
                letter, limit, low, high = node
                stack += [(low, reach.into(counts, letter, limit, False)), (high, reach.into(counts, letter, limit, True))]
            else:
                rows.append(reach.rows)
                cells.append(np.full(len(reach.rows), node))
        return np.concatenate(rows), np.concatenate(cells)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each row of ``short`` and of ``long``: whether one edit separates them. The words of ``long``
    have as many letters, or one more."""
    n = short.shape[1]
    ahead = short[:, None] == long[None, :, :n]
    if long.shape[1] == n:
        return n - ahead.sum(axis=2) == 1
    behind = short[:, None] == long[None, :, 1:]
    # Equal up to some letter, and from there on equal to what follows one letter later.
    start = np.where(ahead.all(axis=2), n, ahead.argmin(axis=2))
    end = np.where(behind.all(axis=2), 0, n - behind[:, :, ::-1].argmin(axis=2))
    return end <= start


def near_words(queries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and of ``points`` that one edit separates. All queries have one length, all
    points the same or one letter more."""
    if not len(queries) or not len(points):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    short, long = letters(queries), letters(points)
    own, counts = letter_counts(queries), letter_counts(points)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    stack = [(np.arange(len(points)), _start(len(queries), 1, int(short.shape[1] == long.shape[1])))]
    while stack:
        rows, reach = stack.pop()
        if not len(reach.rows):
            continue
        cut = _cut(counts[rows]) if len(rows) > _LEAF else None
        if cut:
            low = counts[rows, cut[0]] <= cut[1]
            stack += [(rows[low], reach.into(own, *cut, False)), (rows[~low], reach.into(own, *cut, True))]
            continue
        for p in np.array_split(rows, -(-len(rows) // 1000)):  # many words can share their letters
            step = max(1, 4_000_000 // (len(p) * long.shape[1]))
            for start in range(0, len(reach.rows), step):
                q = reach.rows[start:start + step]
                i, j = np.nonzero(_one_edit(short[q], long[p]))
                found.append((q[i], p[j]))
    return tuple(map(np.concatenate, zip(*found)))


# Variants and their forms --------------------------------------------------------------------

def _learn_cells(words: DataFrame, number: int) -> dict[int, Cells]:
    """By length, the cells of the ``number`` words, learned from about ``SAMPLE`` of them, by hash."""
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(-(-number // SAMPLE) or 1)) == 0).select("word")
    found = sample.toPandas()["word"]
    most = CELL_WORDS * min(1.0, SAMPLE / max(number, 1))
    return {length: Cells.learn(letter_counts(own.to_numpy()), most) for length, own in found.groupby(found.str.len())}


def find_near(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``best``: how many of ``words`` (word, n) are one edit away from a word,
    and the most frequent of them as a struct (less, near), where less is the negative of its n."""
    cells = _learn_cells(words, words.count())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for length, own in frame.groupby(frame["word"].str.len()):
                counts = letter_counts(own["word"].to_numpy())
                # As a point among its equals in length, and as a query there and one letter further.
                for to, role, gain, lose in (length, 0, 0, 0), (length, 1, 1, 1), (length + 1, 2, 1, 0):
                    rows, cell = cells.get(to, Cells()).find(counts, gain, lose)
                    part = own.iloc[rows]
                    yield pa.RecordBatch.from_pandas(pd.DataFrame({
                        "length": to, "cell": cell, "role": role, "word": part["word"].to_numpy(), "n": part["n"].to_numpy()}),
                        preserve_index=False)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        role, word, n = (rows[c].to_numpy() for c in ("role", "word", "n"))
        points = np.flatnonzero(role == 0)
        near = []
        for kind in (1, 2):
            queries = np.flatnonzero(role == kind)
            q, p = near_words(word[queries], word[points])
            near.append((queries[q], points[p]))
            if kind == 2:  # words of equal length find each other, shorter and longer ones only once
                near.append((points[p], queries[q]))
        a, b = map(np.concatenate, zip(*near))
        found = pd.DataFrame({"word": word[a], "less": -n[b], "near": word[b]}).sort_values(["word", "less", "near"])
        groups = found.groupby("word", sort=False)
        return groups.first().assign(n_near=groups.size()).reset_index()

    dealt = words.mapInArrow(deal, "length long, cell long, role long, word string, n long")
    return (dealt.groupBy("length", "cell").applyInPandas(search, "word string, less long, near string, n_near long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: the last word that each word of ``forms`` (word, form) leads to.

    Each round doubles the length of the way followed. As frequencies grow along it, few are needed.
    """
    state = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(state.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if not moved.where("next is not null").limit(1).count():
            return state
        state = moved.drop("next")


def group_spellings(docs: DataFrame) -> DataFrame:
    """One row per frequent word of the texts: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one edit away, if it occurs at least ``FORM_RATIO`` times as
    often as the word (ties: the first in code-point order). ``root`` is where forms of forms end, the
    word itself if it has none. A null text has no words; repeated rows count each time; other columns
    than doc_id and text are ignored. An empty table gives no rows.
    """
    words = saved(count_words(docs))
    near = words.join(find_near(words), "word", "left")
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = saved(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              F.when(is_form, F.col("best.near")).alias("form"),
                              F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = follow_forms(found.where("form is not null"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def documents_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return group_spellings(read_documents(spark, source_dir))
