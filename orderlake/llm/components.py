"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import attach, saved


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links ``a``-``b`` reduced to one link from each node to the least node it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for side in (x, y):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _least(edges: DataFrame) -> DataFrame:
    return saved(edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")))


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its least reachable node) for every node but the least ones.

    ``edges`` has long columns a and b. Each round links every neighbour of a node to the node's
    least neighbour, first among greater, then among lesser neighbours, until only stars remain;
    the number of rounds grows with the logarithm of the longest path. No node's neighbours are
    gathered in one row or task.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    state = None
    while True:
        both = saved(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        low = _least(both).withColumn("low", F.least("a", "low"))
        large = saved(attach(both, low, "a", "n").where("b > a")
                      .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _least(large)
        small = attach(large, low, "a", "n").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.union(low.select("a", F.col("low").alias("b"))).distinct())
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
