"""Quality rules on whole texts, led by how well zstandard compresses them.

Repetitive text compresses far better than prose, random characters far worse. How well prose
compresses depends on its length, so every length has its own band of allowed ratios. A text must lie
in the band of its whole length, and most of it in chunks that lie in theirs: a long text can hide a
repetitive half behind a fair overall ratio.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import WORD, in_small_batches, read_documents

# Greatest length in bytes, least and greatest ratio of length to compressed length.
BANDS = (
    (256, 0.95, 3.0),
    (1024, 1.15, 3.2),
    (4096, 1.35, 3.8),
    (16_384, 1.5, 4.8),
    (65_536, 1.6, 5.8),
    (float("inf"), 1.6, 7.0),
)
CHUNK = 4096
OUTSIDE = 0.25  # share of a text's bytes that may lie in chunks outside their band
LEVEL = 3
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words
FEWEST_WORDS, REPEATED_PERCENT = 20, 30
_WORD = re.compile(WORD)
_BLANK = re.compile(r"[\x20\x09-\x0D]")
_PIECE = 1_000_000  # characters
_FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "ratio": "double",
           "outside_share": "double"}


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more.

    ``window`` is a power of two: numbers of runs are made from pairs of runs of half the length, so
    that equal numbers mean equal words.
    """
    if len(ids) <= window:
        return 0
    step = 1
    while step < window:
        found, ids = np.unique(ids[:-step] * (ids.max() + 1) + ids[step:], return_inverse=True)
        if len(found) == len(ids):  # no shorter run occurs twice
            return 0
        step *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    change = np.zeros(len(ids) + window, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeats += 1
        elif _WORD.search(line):
            seen.add(line)
    return repeats


def words(text: str) -> Iterator[str]:
    """The words of a text, found piece by piece so that long texts need little memory."""
    def pieces() -> Iterator[list[str]]:
        start = 0
        while start < len(text):
            blank = _BLANK.search(text, start + _PIECE)
            end = blank.start() if blank else len(text)
            yield _WORD.findall(text, start, end)
            start = end
    return chain.from_iterable(pieces())


class CompressionBands:
    """Compression ratios and the limits of their lengths."""

    def __init__(self, bands: Sequence[tuple[float, float, float]] = BANDS, chunk: int = CHUNK,
                 outside: float = OUTSIDE):
        self.bands, self.chunk, self.outside = bands, chunk, outside
        self.lengths = [band[0] for band in bands]
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)

    def ratio(self, data: memoryview | bytes) -> float:
        return len(data) / len(self.compressor.compress(data))

    def fits(self, data: memoryview | bytes, ratio: float) -> bool:
        _, least, greatest = self.bands[bisect_left(self.lengths, len(data))]
        return least <= ratio <= greatest

    def judge(self, data: bytes) -> tuple[bool, float, float]:
        """Whether to keep the text, its ratio and the share of it in chunks outside their band."""
        if not data:
            return False, 0.0, 0.0
        ratio = self.ratio(data)
        outside = 0
        if len(data) > self.chunk:
            for start in range(0, len(data), self.chunk):
                part = memoryview(data)[start:start + self.chunk]
                if not self.fits(part, self.ratio(part)):
                    outside += len(part)
        share = outside / len(data)
        return self.fits(data, ratio) and share <= self.outside, ratio, share


def measure(text: str, bands: CompressionBands) -> tuple:
    """The columns of one text, in the order of ``_FIELDS``."""
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    ids = np.fromiter(map(number.__getitem__, words(text)), np.int64)
    repeats = repeated_words(ids)
    failed = len(ids) < FEWEST_WORDS or 100 * repeats > REPEATED_PERCENT * len(ids)
    fits, ratio, share = bands.judge(text.encode())
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    return (len(ids), len(text) - blanks, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeats,
            failed, fits and not failed, ratio, share)


def quality_rules(docs: DataFrame, bands: Sequence[tuple[float, float, float]] = BANDS, chunk: int = CHUNK,
                  outside: float = OUTSIDE) -> DataFrame:
    """One row per row of ``docs``: doc_id, counts of words, symbols and repeats, the verdicts
    ``base_failed`` and ``kept``, the compression ``ratio`` and ``outside_share``.

    ``bands``: greatest length, least and greatest ratio, by length. A null text counts as empty, and
    an empty text has a ratio of 0 and fails. Repeated rows are judged alike, each on its own; other
    columns are ignored. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = CompressionBands(bands, chunk, outside)
        for batch in batches:
            found = [measure(text.as_py() or "", judge) for text in batch.column(1)]
            columns = map(pa.array, zip(*found)) if found else [pa.array([])] * len(_FIELDS)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *_FIELDS])

    return (in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, " + ", ".join(f"{name} {kind}" for name, kind in _FIELDS.items())))


def documents_judged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules(read_documents(spark, source_dir))
