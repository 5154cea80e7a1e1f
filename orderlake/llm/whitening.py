"""Whitening of embeddings with a covariance found by polarisation.

The variance of a sum of two dimensions is the sum of their variances plus twice their covariance. So
the exact sums of squares of every centred dimension, and of every sum of two dimensions, give all
covariances by subtraction. Entries are scaled to whole numbers first, so that these sums have no
rounding, in whatever order Spark adds them; the eigenvectors of their covariance whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import checkpoint_root
from orderlake.session import new_run_id

SCALE, OFFSET = 64, 1_000_000
GREATEST = 1 << 50  # of a scaled entry; leaves room for exact sums of squares in decimals
COMPONENTS = 16
_ROWS = 2000  # vectors computed at a time
_SMALL = 1 << 24  # centred entries up to this leave room for exact 64-bit sums of ``_ROWS`` squares
_SUM = "decimal(38,0)"


def scaled(name: str) -> Column:
    """The entries of an array as whole numbers: floor(64 * entry) + 1000000, cut off at ``GREATEST``."""
    within = lambda c: F.least(F.greatest(c.cast("double") * SCALE, F.lit(-float(GREATEST))), F.lit(float(GREATEST)))
    return F.transform(name, lambda c: F.floor(within(c)).cast("long") + OFFSET)


def usable(name: str) -> Column:
    """Whether an array is neither null nor empty and holds finite numbers only."""
    finite = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce((F.size(name) > 0) & F.forall(name, finite), F.lit(False))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, _matrix(part.column(column))


def _exact(x: np.ndarray) -> np.ndarray:
    """``x``, as Python integers where squares could exceed 64 bits."""
    return x if np.abs(x).max(initial=0) < _SMALL else x.astype(object)


def _sums(vectors: DataFrame, measure) -> np.ndarray:
    """The exact sums over all vectors of the whole numbers that ``measure`` gives per block.

    Every task sends one row per number, and these are summed by their position.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches, 0):
            found = measure(x).astype(object)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                              pa.array([str(v) for v in total])], ["at", "value"])

    rows = (vectors.select("x").mapInArrow(run, "at int, value string")
            .groupBy("at").agg(F.sum(F.col("value").cast(_SUM)).alias("value")).collect())
    found = np.zeros(len(rows), object)
    for row in rows:
        found[row["at"]] = int(row["value"])
    return found


def polarised_covariance(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums and covariance (divisor n) of the whole-number arrays ``x``.

    Values are centred on the whole number next to their mean before they are squared; what this
    misses of the mean is put right exactly.
    """
    totals = _sums(vectors, lambda x: np.r_[len(x), x.sum(axis=0)])
    if not len(totals):
        return 0, [], np.zeros((0, 0))
    n, sums = int(totals[0]), [int(v) for v in totals[1:]]
    d = len(sums)
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    first, second = np.triu_indices(d, 1)

    def squares(x: np.ndarray) -> np.ndarray:
        y = _exact(x - centre)
        pairs = [np.square(y[:, i:i + 1] + y[:, i + 1:]).sum(axis=0) for i in range(d - 1)]
        return np.concatenate([np.square(y).sum(axis=0), *pairs])

    found = _sums(vectors, squares)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)
    single = n * found[:d] - rest ** 2  # n squared times the variance, a whole number
    double = n * found[d:] - (rest[first] + rest[second]) ** 2
    covariance = np.zeros((d, d))
    covariance[np.arange(d), np.arange(d)] = [v / n ** 2 for v in single]
    cross = [v / (2 * n ** 2) for v in double - single[first] - single[second]]
    covariance[first, second] = covariance[second, first] = cross
    return n, sums, covariance


@dataclass
class Whitening:
    """A fitted whitening: count and sums of the fitted vectors, and a column per component."""
    n: int
    sums: list[int]
    directions: np.ndarray  # unit eigenvectors
    values: np.ndarray  # their eigenvalues, falling
    trace: float

    def _centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``x`` less the rounded mean, and what is missing of n times it."""
        centre = np.array([round(Fraction(s, self.n)) for s in self.sums], np.int64)
        return x - centre, np.array([s - self.n * int(c) for s, c in zip(self.sums, centre)], object)

    def project(self, x: np.ndarray) -> np.ndarray:
        y, rest = self._centred(x)
        return (y - (rest / self.n).astype(float)) @ self.directions / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sums of (n * x - sum) squared, None where one exceeds 64 bits."""
        y, rest = self._centred(x)
        most = float(self.n) * float(np.abs(y).max(initial=0) + 1)
        if most ** 2 * x.shape[1] < 2 ** 62:
            return np.square(self.n * y - rest.astype(np.int64)).sum(axis=1).tolist()
        exact = np.square(self.n * y.astype(object) - rest).sum(axis=1)
        return [int(v) if v < 2 ** 63 else None for v in exact]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening by the strongest ``components`` of the arrays ``x``, None if there are no vectors.

    Components without variance can't be whitened and are left out.
    """
    n, sums, covariance = polarised_covariance(vectors)
    if not n:
        return None
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > np.trace(covariance) * 1e-12]
    return Whitening(n, sums, directions[:, order], values[order], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Greatest difference between the covariance of the whitened vectors and the identity."""
    k = len(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k + k * k)
        for _, x in _blocks(batches, 0):
            white = model.project(x)
            total += np.r_[white.sum(axis=0), (white.T @ white).ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

    rows = (vectors.select("x").mapInArrow(run, "at int, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())
    total = np.array([r["value"] for r in rows]) / model.n
    mean, product = total[:k], total[k:].reshape(k, k)
    return float(np.abs(product - np.outer(mean, mean) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, key: str, embedding: str, components: int = COMPONENTS) -> DataFrame:
    """``key``, component (from 1), n, deviation, whitened, explained and identity_error.

    Fitted on every distinct scaled vector once; each usable row of ``vectors`` gets a row per
    component, repeated rows and null keys included. Vectors that are null, empty or hold null or
    non-finite entries are left out; all others must have the same length. Entries whose
    scaled size exceeds ``GREATEST`` count as that. Where all vectors are equal, or none is left,
    there are no components and so no rows. ``deviation`` is null where it exceeds 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(embedding)).select(F.col(key).cast("long").alias(key), scaled(embedding).alias("x"))
    # Few different numbers occur in a dimension, so the stored list is small next to the vectors.
    path = f"{checkpoint_root(spark)}/orderlake/vectors-{new_run_id()}"
    rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    model = fit_whitening(distinct, components)
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = f"`{key}` long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.values):
        return spark.createDataFrame([], schema)
    error = identity_error(distinct, model)
    k = len(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches, 1):
            m = len(x)
            each = pa.array(np.repeat(np.arange(m), k))
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, model.n)), pa.array(model.deviations(x), pa.int64()).take(each),
                pa.array(model.project(x).ravel()), pa.array(np.tile(model.values / model.trace, m)),
                pa.array(np.full(m * k, error))], names)

    return rows.mapInArrow(run, schema)


def embeddings_whitened(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding")
