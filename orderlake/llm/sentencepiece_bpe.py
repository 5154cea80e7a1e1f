"""Byte-pair encoding and decoding with a SentencePiece model, in vectorised merge rounds.

The distinct words of many texts lie in one flat array of symbols. Each round finds the best-ranked
pair of every word, merges all its occurrences from left to right at once, closes the gaps, and drops
the words that have no pair left. Only the model's vocabulary is read from its file; executors need
neither the file nor the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import in_small_batches, read_documents

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"  # stands for a blank in pieces
_NONE = np.iinfo(np.int32).max
# Characters encoded together, and words kept from one group of texts to the next.
_CHARS, _KEPT_WORDS = 1_000_000, 200_000


class Vocabulary:
    """Pieces, their ranks and all merges of a BPE model with byte fallback and no normalisation."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        n = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        symbols = {pieces[i]: i for i in plain}
        self.byte_ids = np.zeros(256, np.int32)
        self.raw = [p.replace(MARK, " ").encode() for p in pieces]
        for i in range(n):
            if model.is_byte(i):
                self.byte_ids[int(pieces[i][3:5], 16)] = i
                self.raw[i] = bytes([int(pieces[i][3:5], 16)])
        for char in sorted({c for i in plain for c in pieces[i]} - symbols.keys()):
            symbols[char] = len(symbols) + n  # part of a piece, but no piece itself
        self.pieces, self.unknown = n, max([n, *symbols.values()]) + 1
        self.char_symbol = {ord(s): i for s, i in symbols.items() if len(s) == 1}
        scores = {i: model.get_score(i) for i in plain}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.rank = np.full(n, _NONE, np.int32)
        merges, late = {}, set()
        for i in plain:
            self.rank[i] = order[scores[i]]
            for cut in range(1, len(pieces[i])):
                left, right = symbols.get(pieces[i][:cut]), symbols.get(pieces[i][cut:])
                if left is not None and right is not None:
                    merges[left * (self.unknown + 1) + right] = i
                    late |= {s for s in (left, right) if s in scores and scores[s] <= scores[i]}
        self.pair_keys = np.array(sorted(merges), np.int64)
        self.pair_merged = np.array([merges[k] for k in self.pair_keys.tolist()], np.int32)
        # A merge into one of these can open a better pair at once, so only one is made per round.
        self.one_by_one = np.zeros(n, bool)
        self.one_by_one[list(late)] = True
        # Words end before a blank's mark, unless pieces reach across it.
        inner = any(MARK in pieces[i].lstrip(MARK) for i in plain)
        self.word = re.compile("(?s:.+)" if inner else f"{MARK}+[^{MARK}]*")

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges to, or -1."""
        keys = left.astype(np.int64) * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_merged[at], -1).astype(np.int32)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of every word, as the bytes of 32-bit integers."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        codes, back = np.unique(chars, return_inverse=True)
        symbol = np.array([self.char_symbol.get(c, self.unknown) for c in codes.tolist()], np.int32)[back]
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        at = np.arange(len(chars), dtype=np.int64)
        done = []
        merged = np.full(len(symbol), -1, np.int32)  # of the pair that starts at each symbol
        stale = np.ones(len(symbol), bool)
        while len(symbol):
            pair = np.flatnonzero(stale[:-1] | stale[1:])
            merged[pair] = np.where(word[pair] == word[pair + 1], self._merged(symbol[pair], symbol[pair + 1]), -1)
            merged[-1] = -1
            rank = np.where(merged >= 0, self.rank[merged], _NONE)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            finished = np.repeat(best == _NONE, lengths)
            if finished.any():
                done.append((word[finished], symbol[finished], at[finished]))
            hit = np.flatnonzero((rank == np.repeat(best, lengths)) & ~finished)
            # Of overlapping occurrences every second one is merged, from the left.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hit) > 1], np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            single = self.one_by_one[merged[hit]]
            if single.any():
                first = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
                hit = hit[first | ~single]
            symbol[hit] = merged[hit]
            keep = ~finished
            keep[hit + 1] = False
            stale = np.zeros(len(symbol), bool)
            stale[hit] = True
            word, symbol, at, merged, stale = word[keep], symbol[keep], at[keep], merged[keep], stale[keep]
        word, symbol, at = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(at)  # characters' places keep both words and symbols in order
        word, symbol, at = word[order], symbol[order], at[order]
        foreign = np.flatnonzero(symbol >= self.pieces)  # single characters without a piece: their bytes
        if len(foreign):
            texts = [chr(c).encode() for c in chars[at[foreign]].tolist()]
            sizes = np.ones(len(symbol), np.int64)
            sizes[foreign] = [len(t) for t in texts]
            word, symbol, spread = np.repeat(word, sizes), np.repeat(symbol, sizes), np.repeat(sizes, sizes)
            symbol[symbol >= self.pieces] = self.byte_ids[np.frombuffer(b"".join(texts), np.uint8)]
        ends = (np.searchsorted(word, np.arange(len(words)), "right") * 4).tolist()
        data = symbol.astype("<i4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str], cache: dict[str, bytes] | None = None) -> list[np.ndarray]:
        """The ids of each text. ``cache`` keeps words that later calls may meet again."""
        cache = {} if cache is None else cache
        split = [self.word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = list(dict.fromkeys(w for words in split for w in words if w not in cache))
        if new:
            cache.update(zip(new, self.encode_words(new)))
        return [np.frombuffer(b"".join(map(cache.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids, without the blank that encoding puts first."""
        data = b"".join(map(self.raw.__getitem__, ids.tolist()))
        return (data[1:] if data[:1] == b" " else data).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; null and empty texts have no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, bytes] = {}

        def flush(keys: list, texts: list[str]) -> pa.RecordBatch:
            found = vocabulary.encode(texts, cache)
            if len(cache) > _KEPT_WORDS:
                cache.clear()
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), ids], ["doc_id", "ids"])

        for batch in batches:
            keys, texts, size = [], [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > _CHARS:
                    yield flush(keys, texts)
                    keys, texts, size = [], [], 0
            if keys:
                yield flush(keys, texts)

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [vocabulary.decode(ids.values.to_numpy()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are those of the ids in decimal, joined by commas, and of the decoded text. A null
    text counts as empty; repeated rows stay; an empty table gives no rows; columns other than doc_id
    and text are ignored. The model's path defaults to its file in the folder TOKENIZER_DIR.
    """
    vocabulary = Vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    rows = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def documents_encoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    return encode_documents(read_documents(spark, source_dir))


def encode_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token count and digests of every row of ``docs``."""
    return encode_documents(docs)
