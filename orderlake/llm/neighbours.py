"""Approximate nearest neighbours with learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into balanced parts that keep neighbours
together. A small classifier learns which parts hold a vector's neighbours. It gives every vector of
the table its part, and routes each query to the most probable parts, where all vectors are compared
exactly. How many parts a query needs is measured on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import attach, saved

SAMPLE = 16_384
PART_VECTORS, MOST_PARTS = 256, 256  # vectors of the sample in a part, and parts
GRAPH_NEIGHBOURS = 10
SAMPLE_RECALL = 0.95  # that routing must reach on the sample
_HIDDEN = 128
_CHUNK, _QUERIES = 20_000, 4_000  # vectors and queries that one task compares


def _nearest(x: np.ndarray, k: int, rows: np.ndarray | None = None) -> np.ndarray:
    """The k nearest others of each of the unit vectors ``x`` (or of its ``rows``)."""
    rows = np.arange(len(x)) if rows is None else rows
    found = []
    for start in range(0, len(rows), 256):
        own = rows[start:start + 256]
        near = x[own] @ x.T
        near[np.arange(len(own)), own] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k].copy())  # a view would keep the whole block
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 10) -> np.ndarray:
    """A part for each vertex of the neighbour ``graph``; ``parts`` is a power of two.

    Starts from median cuts along the main direction and moves vertices to the part of most of their
    neighbours, the greatest gains first, while parts stay within a tenth of equal size.
    """
    part = np.zeros(len(x), np.int64)
    for _ in range(parts.bit_length() - 1):
        part *= 2
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            centred = x[rows] - x[rows].mean(axis=0)
            main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[rows[np.argsort(centred @ main, kind="stable")[len(rows) // 2:]]] += 1
    most, least = len(x) / parts * 1.1, len(x) / parts * 0.9
    size = np.bincount(part, minlength=parts)
    for _ in range(sweeps):
        near = np.zeros((len(x), parts), np.int32)
        np.add.at(near, (np.arange(len(x))[:, None], part[graph]), 1)
        np.add.at(near, (graph, part[:, None]), 1)
        best = near.argmax(axis=1)
        gain = near[np.arange(len(x)), best] - near[np.arange(len(x)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if size[best[i]] + 1 <= most and size[part[i]] - 1 >= least:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A network of one hidden layer from unit vectors to part probabilities (as logits)."""
    hidden: np.ndarray
    output: np.ndarray
    probes: int = 1

    def __call__(self, x: np.ndarray) -> np.ndarray:
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return self._forward(x)[1]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(x @ self.hidden[:-1] + self.hidden[-1], 0)
        return inner, inner @ self.output[:-1] + self.output[-1]


def fit_router(x: np.ndarray, steps: int = 250) -> Router:
    """Cut the neighbour graph of the sample ``x`` and learn the way to its parts."""
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    n = len(x)
    parts = 1 << int(np.log2(np.clip(n // PART_VECTORS, 1, MOST_PARTS)))
    rng = np.random.default_rng(0)
    shape = [(x.shape[1] + 1, _HIDDEN), (_HIDDEN + 1, parts)]
    weights = [(rng.standard_normal(s) * np.sqrt(2 / s[0])).astype(np.float32) for s in shape]
    router = Router(*weights)
    if parts == 1:
        return router
    graph = _nearest(x, GRAPH_NEIGHBOURS)
    part = balanced_parts(x, graph, parts)
    wanted = np.zeros((n, parts), np.float32)  # where a vector's neighbours are, itself included
    np.add.at(wanted, (np.arange(n)[:, None], np.column_stack([part[graph], part])), 1 / (GRAPH_NEIGHBOURS + 1))
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, n, min(n, 4096))
        inner, logits = router._forward(x[rows])
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
        back = (error @ router.output[:-1].T) * (inner > 0)
        slopes = [np.vstack([x[rows].T @ back, back.sum(axis=0)]), np.vstack([inner.T @ error, error.sum(axis=0)])]
        for w, a, b, slope in zip(weights, first, second, slopes):
            a += 0.1 * (slope - a)
            b += 0.01 * (slope * slope - b)
            w -= 0.01 * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
    logits = router(x)
    tests = np.arange(0, n, max(1, n // 1000))
    near = _nearest(x, 5, tests)
    order = np.argsort(-logits[tests], axis=1)
    place = np.argsort(order, axis=1)  # how many parts are more probable than each
    needed = np.take_along_axis(place, logits.argmax(axis=1)[near], axis=1)
    router.probes = int(np.quantile(needed, SAMPLE_RECALL)) + 1
    return router


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is not null or zero and has only finite components."""
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id (long, unique) and embedding (arrays of one length); queries are its rows
    where ``is_query`` holds, candidates all rows but the query's own. The score is the cosine in
    double precision; ties go to the smaller vec_id. Null and zero vectors and such with null or
    non-finite components take no part. With fewer candidates than ``k`` all are returned; an empty
    table gives no rows; other columns are ignored.
    """
    good = vectors.where(usable()).select(F.col("vec_id").cast("long"), "embedding")
    # Of equal vectors only the k + 1 least ids can ever be among a query's k nearest.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = saved(good.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("embedding")
                   .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("head", F.col("ids")[0]))
    sample = points.orderBy(F.xxhash64("head")).limit(SAMPLE).select("embedding").toPandas()
    if sample.empty:
        return good.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score")).where("false")
    router = fit_router(_matrix(sample["embedding"]))

    def place_points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(part=router(_matrix(rows["embedding"])).argmax(axis=1))

    kind = dict(points.dtypes)["embedding"]
    placed = saved(points.mapInPandas(place_points, f"embedding {kind}, ids array<long>, head long, part int"))
    sizes = {r["part"]: r["n"] for r in placed.groupBy("part").agg(F.count("*").alias("n")).collect()}
    held = np.array([sizes.get(p, 0) for p in range(router.output.shape[1])])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The most probable parts of each query; more of them where they hold too few vectors."""
        for rows in batches:
            if len(rows):
                order = np.argsort(-router(_matrix(rows["embedding"])), axis=1, kind="stable")
                before = np.cumsum(held[order], axis=1) - held[order]
                row, rank = np.nonzero(((np.arange(len(held)) < router.probes) | (before <= k)) & (held[order] > 0))
                yield rows.iloc[row].assign(part=order[row, rank])

    queries = saved(good.where(is_query))
    asked = saved(queries.groupBy("embedding").agg(F.count("*").alias("n"))
                  .join(points.select("embedding", "head"), "embedding"))
    routed = saved(asked.select("head", "embedding").mapInPandas(route, f"head long, embedding {kind}, part int"))
    blocks = (placed.groupBy("part").agg(F.ceil(F.count("*") / _CHUNK).alias("chunks"))
              .join(routed.groupBy("part").agg(F.ceil(F.count("*") / _QUERIES).alias("groups")), "part"))
    spread = lambda name, count: F.pmod(F.xxhash64("head"), F.col(count)).alias(name)
    every = lambda name, count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias(name)
    left = (routed.join(blocks, "part").select("part", "head", "embedding", "chunks", spread("group", "groups"))
            .select("part", "head", "embedding", "group", every("chunk", "chunks")))
    right = (placed.join(blocks, "part").select("part", "ids", "embedding", "groups", spread("chunk", "chunks"))
             .select("part", "ids", "embedding", "chunk", every("group", "groups")))

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(there):
            c, q = _matrix(there["embedding"]), _matrix(asked["embedding"])
            length, own = np.linalg.norm(c, axis=1), np.linalg.norm(q, axis=1)
            ids = there["ids"].to_numpy()
            few = min(len(c), k + 1)
            for start in range(0, len(q), 256):
                far = -(q[start:start + 256] @ c.T / length)
                # All that tie with the last place stay, within rounding: exact scores and ids decide below.
                most = np.partition(far, few - 1, axis=1)[:, few - 1] + 1e-12 * own[start:start + 256]
                for i, rows in enumerate(map(np.flatnonzero, far <= most[:, None]), start):
                    # Summed in the same order for every pair, so equal vectors have equal scores.
                    score = (q[i] * c[rows]).sum(axis=1) / (own[i] * length[rows])
                    pairs = sorted((-s, v) for s, r in zip(score.tolist(), rows) for v in ids[r])[:k + 1]
                    found += [(asked["head"].iloc[i], v, -s) for s, v in pairs]
        return pd.DataFrame(found, columns=["head", "vec_id", "score"])

    near = (left.groupBy("part", "chunk", "group").cogroup(right.groupBy("part", "chunk", "group"))
            .applyInPandas(compare, "head long, vec_id long, score double"))
    best = F.row_number().over(Window.partitionBy("head").orderBy(F.desc("score"), "vec_id"))
    lists = (near.withColumn("place", best).where(F.col("place") <= k + 1).groupBy("head")
             .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")))
    answers = saved(asked.join(lists, "head").select("embedding", "n", "near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (attach(queries.withColumnRenamed("vec_id", "query_id"), answers, "embedding", "n")
            .select("query_id", F.posexplode(others).alias("pos", "found"))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "found.vec_id", "found.score"))


def embeddings_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of the embeddings table."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
