"""Distributed exact lower median and sketch quantiles against brute force."""

import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.operators.stats import kth_smallest, lower_median


def brute_lower_median(values):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[math.ceil(len(vals) / 2) - 1]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), max_size=40))
def test_lower_median_matches_brute_force(spark, values):
    df = spark.createDataFrame([(None if v is None else Decimal(v) / 4,) for v in values],
                               "v decimal(12,2)")
    row = lower_median(df, "v").first()
    expected = brute_lower_median([None if v is None else Decimal(v) / 4 for v in values])
    assert row["n"] == sum(v is not None for v in values)
    assert row["median"] == expected


def test_bracket_search_is_exact_with_a_coarse_sketch(spark):
    # A coarse sketch (accuracy 20) makes the bracket cover many values and ties.
    values = [i % 97 for i in range(5000)] + [1000] * 300
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(7)
    row = lower_median(df, "v", accuracy=20).first()
    assert row["median"] == brute_lower_median(values)
    third = kth_smallest(df, "v", lambda n: n - n + 3, 0.0, accuracy=20).first()
    assert third["median"] == sorted(values)[2]
