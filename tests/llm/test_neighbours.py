"""Nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"


def _found(spark, vectors, k=5):
    df = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA).repartition(3)
    found = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return found


def test_recall_and_order(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((20, 16))
    x = (centres[rng.integers(0, 20, 3000)] + 0.4 * rng.standard_normal((3000, 16))).astype(np.float32)
    x[1000:2000] = x[7]  # a third of all rows are copies
    found = _found(spark, dict(enumerate(x.tolist())))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for i in range(0, 3000, 10):
        near = np.round(unit @ unit[i], 12)
        near[i] = -9
        best = np.lexsort((np.arange(3000), -near))[:5]
        assert [r for r, _, _ in found[i]] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(unit[i] @ unit[v]) for _, v, s in found[i])
        hits += len({v for _, v, _ in found[i]} & set(best.tolist()))
    assert hits > 0.9 * 5 * 300


def test_odd_vectors(spark):
    vectors = {0: [1.0, 0.0], 1: [1.0, 0.0], 2: None, 3: [0.0, 0.0], 4: [1.0, None], 5: [float("nan"), 1.0],
               6: [float("inf"), 1.0], 7: [0.0, 2.0], 10: None}
    assert _found(spark, vectors) == {0: [(1, 1, 1.0), (2, 7, 0.0)]}
    assert _found(spark, {0: None}) == {}


def test_ties_of_many_different_vectors_go_to_the_smallest_ids(spark):
    vectors = {0: [1.0, 0.0]} | {i: [2.0 ** (i * 7 % 41 - 20)] * 2 for i in range(101, 142)}
    found = _found(spark, vectors)
    assert [v for _, v, _ in found[0]] == [101, 102, 103, 104, 105]
