"""Whitening against a plain version in exact fractions, on vectors made up for the tests."""

import math
from fractions import Fraction

import numpy as np
import pytest

from orderlake.llm.whitening import OFFSET, polarised_covariance, whiten

SCHEMA = "vec_id long, v array<double>, n string, x int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 7) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def plain(vectors):
    """Scaled vectors, and the exact covariance of the distinct ones."""
    scaled = [tuple(math.floor(64 * c) + OFFSET for c in v) for v in vectors]
    fit = sorted(set(scaled))
    n, d = len(fit), len(fit[0])
    mean = [Fraction(sum(x[i] for x in fit), n) for i in range(d)]
    cov = [[sum((x[i] - mean[i]) * (x[j] - mean[j]) for x in fit) / n for j in range(d)] for i in range(d)]
    return scaled, fit, mean, cov


@pytest.mark.parametrize("spread", [0.2, 3e6])  # the second needs more than 64 bits
def test_whitening_equals_a_plain_version(spark, spread):
    rng = np.random.default_rng(4)
    mix = rng.standard_normal((5, 5))
    vectors = (rng.standard_normal((80, 5)) @ mix * spread).tolist()
    vectors += [vectors[0]] * 30  # a vector repeated often counts once
    unusable = [None, [], [1.0, None, 1.0, 1.0, 1.0], [1.0, float("nan"), 1.0, 1.0, 1.0], [float("inf")] * 5]
    rows = whiten(table(spark, vectors + unusable), "vec_id", "v", 3).collect()
    scaled, fit, mean, cov = plain(vectors)
    exact = np.array(cov, dtype=float)
    values, directions = np.linalg.eigh(exact)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(rows) == 3 * len(vectors)
    signs = {}
    for r in rows:
        x, k = scaled[r["vec_id"]], r["component"] - 1
        deviation = sum((len(fit) * (a - m)) ** 2 for a, m in zip(x, mean))
        assert r["deviation"] == (deviation if deviation < 2 ** 63 else None) and r["n"] == len(fit)
        white = float(np.array([float(a - m) for a, m in zip(x, mean)]) @ directions[:, k] / np.sqrt(values[k]))
        sign = signs.setdefault(k, 1 if white * r["whitened"] > 0 else -1)
        assert math.isclose(white * sign, r["whitened"], rel_tol=1e-7, abs_tol=1e-7)
        assert math.isclose(r["explained"], values[k] / values.sum(), rel_tol=1e-9)
        assert r["identity_error"] < 1e-9


def test_covariance_has_no_rounding(spark):
    vectors = [[i * 1.0, 3.0 * i + i % 2, 5.0] for i in range(-40, 41)]
    _, fit, mean, cov = plain(vectors)
    n, sums, found = polarised_covariance(spark.createDataFrame([(list(x),) for x in fit], "x array<long>"))
    assert (n, sums) == (len(fit), [int(m * n) for m in mean])
    assert found.tolist() == [[float(c) for c in row] for row in cov]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 4])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors), "vec_id", "v").count() == 0


def test_huge_entries_are_cut_off(spark):
    rows = whiten(table(spark, [[1e300, 0.5], [-1e300, 1.0], [0.0, 2.0]]), "vec_id", "v").collect()
    assert len(rows) == 3 * max(r["component"] for r in rows)
    assert all(math.isfinite(r["whitened"]) for r in rows)


def test_directions_without_variance_are_left_out(spark):
    rows = whiten(table(spark, [[i / 4, i / 2, 1.0] for i in range(9)]), "vec_id", "v").collect()
    assert {r["component"] for r in rows} == {1} and len(rows) == 9
