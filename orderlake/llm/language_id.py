"""Language identification in two levels: the language family, then the language within it.

Texts become hashed counts of letters, letter pairs and letter triples. A linear model per family
tells families apart, and within a family every two languages have their own linear support vector
machine whose votes decide. The models are fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import doc_bucket, in_small_batches, read_documents
from orderlake.llm.linear import fit_linear, margins, sigmoid

UNKNOWN = "und"
# Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "af": "germanic", "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic",
    "sv": "germanic", "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance",
    "ro": "romance", "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
SAMPLE_PER_LANGUAGE = 800  # labelled texts that training reads per language, on average
_BITS = 12
_PIECE = 1_000_000
_STEEP = 4.0  # turns a margin into a probability


def letter_features(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed 1- to 3-letter counts of the whole text; None if it has no letter."""
    counts = np.zeros(1 << _BITS)
    any_letter = False
    text = text or ""
    for start in range(0, len(text), _PIECE):  # bounds the memory of very long texts
        piece = text[start:start + _PIECE].lower()
        any_letter = any_letter or any(map(str.isalpha, piece))
        code = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.uint64)
        code = np.where(code < 97, np.uint64(32), code)  # digits and signs only part words
        gram = code.copy()
        for size in range(1, 4):
            if size > 1:
                gram = gram[:-1] * np.uint64(1 << 21) + code[size - 1:]
            place = (gram * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)) >> np.uint64(64 - _BITS)
            counts += np.bincount(place.astype(np.int64), minlength=len(counts))
    if not any_letter:
        return None
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


@dataclass
class LanguageModel:
    families: dict[str, list[str]]  # family: its languages
    family_weights: np.ndarray  # one column per family
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of every row of features."""
        names = list(self.families)
        power = np.exp(_STEEP * np.clip(x @ self.family_weights[:-1] + self.family_weights[-1], -5, 5))
        family, chance = power.argmax(axis=1), power.max(axis=1) / power.sum(axis=1)
        language = np.empty(len(x), object)
        for number, name in enumerate(names):
            rows, members = np.flatnonzero(family == number), self.families[name]
            won = np.zeros((len(rows), len(members)))
            for i, j in combinations(range(len(members)), 2):
                first = sigmoid(_STEEP * margins(x[rows], self.pair_weights[members[i], members[j]]))
                won[:, i] += (first > 0.5) + first / len(members)
                won[:, j] += (first <= 0.5) + (1 - first) / len(members)
            best = won.argmax(axis=1)
            language[rows] = np.array(members, object)[best]
            if len(members) > 1:
                most = (len(members) - 1) * (1 + 1 / len(members))
                chance[rows] *= won[np.arange(len(rows)), best] / most
        return language, chance


def fit_languages(x: np.ndarray, languages: np.ndarray, families: Mapping[str, str] = FAMILIES) -> LanguageModel:
    """The two levels of models from features and their language codes."""
    groups: dict[str, list[str]] = {}
    for code in sorted(set(languages)):
        groups.setdefault(families.get(code, code), []).append(code)
    family = np.array([families.get(code, code) for code in languages])
    weights = np.stack([fit_linear(x, family == name, "hinge") for name in groups], axis=1)
    pairs = {}
    for members in groups.values():
        for a, b in combinations(members, 2):
            rows = (languages == a) | (languages == b)
            pairs[a, b] = fit_linear(x[rows], languages[rows] == a, "hinge")
    return LanguageModel(groups, weights, pairs)


def _train(labelled: DataFrame, per_language: int) -> LanguageModel | None:
    """``labelled``: doc_id, text and lang, not null. Reads about ``per_language`` texts of each."""
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    rate = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < rate[F.col("lang")] * (1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, x.astype(np.float16).tobytes()) for text, lang in zip(*(c.to_pylist() for c in batch.columns))
                     if (x := letter_features(text)) is not None]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([f[0] for f in found], pa.string()),
                                              "x": pa.array([f[1] for f in found], pa.binary())})

    sample = labelled.where(drawn).select("text", "lang").mapInArrow(run, "lang string, x binary").toArrow()
    if not sample.num_rows:
        return None
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float16).reshape(-1, 1 << _BITS).astype(np.float32)
    return fit_languages(x, np.array(sample["lang"].to_pylist(), object))


def _predict(texts: pa.Array, model) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text; without a ``model`` all are unknown."""
    found = [letter_features(t.as_py()) for t in texts]
    rows = [i for i, x in enumerate(found) if x is not None]
    language, score = np.full(len(found), UNKNOWN, object), np.ones(len(found))
    if model is None:
        score[rows] = 0
    elif rows:
        language[rows], score[rows] = model.predict(np.stack([found[i] for i in rows]))
    return language, score


def _learned(docs: DataFrame, learn_from: Column | None, per_language: int):
    known = F.col("text").isNotNull() & F.col("lang").isNotNull()
    return _train(docs.where(known if learn_from is None else known & learn_from).select("doc_id", "text", "lang"), per_language)


def identify_languages(docs: DataFrame, learn_from: Column | None = None,
                       per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score (0 to 1).

    ``docs`` needs doc_id, text and lang; models learn from rows with a text and a language where
    ``learn_from`` holds (default: all), and predictions see the text alone. A text that is null or
    has no letter is ``und`` with score 1, and so is every text, with score 0, if there is nothing
    to learn from. An empty table gives no rows; other columns are ignored.
    """
    model = _learned(docs, learn_from, per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                language, score = _predict(part.column(1), model)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(language, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return (in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def documents_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    found = identify_languages(read_documents(spark, source_dir), learn_from=doc_bucket("doc_id", 3) != 1)
    return found.select("doc_id", (doc_bucket("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` whose language could be told, with that language in ``lang``.

    Every row is judged by itself, so null and repeated ids and any further columns stay as they are. Texts
    that are null or have no letter go. An empty table stays empty; without a single labelled text nothing can be told.
    """
    model = _learned(docs, None, SAMPLE_PER_LANGUAGE)
    names = docs.columns
    text, lang = names.index("text"), names.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                language, _ = _predict(part.column(text), model)
                columns = [*part.columns[:lang], pa.array(language, pa.string()), *part.columns[lang + 1:]]
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(language != UNKNOWN, pa.bool_()))

    return in_small_batches(docs).mapInArrow(run, docs.schema)
