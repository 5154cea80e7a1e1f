"""The cohort grid has the same columns whatever months the data reach."""

import pytest

from orderlake.operators.cohorts import cohort_matrix
from orderlake.plans import gold

SCHEMA = "cohort_label string, order_period_months int, retention_rate double"


@pytest.mark.parametrize("rows, last", [([], 35), ([("2023-01", 0, 100.0), ("2023-01", 2, 50.0)], 35),
                                        ([("2023-01", 0, 100.0), ("2023-01", 41, 5.0)], 41)])
def test_grid_has_all_columns(spark, rows, last):
    grid = cohort_matrix(spark, spark.createDataFrame(rows, SCHEMA))
    assert grid.columns == ["cohort_label"] + [f"M{k}" for k in range(last + 1)]
    values = {(r["cohort_label"], k): r[f"M{k}"] for r in grid.collect() for k in range(last + 1)}
    assert {key: v for key, v in values.items() if v is not None} == {(c, k): v for c, k, v in rows}


def test_grid_of_few_months_of_orders(spark, sf0001):
    assert gold.cohort_matrix(spark, sf0001).columns[-1] == "M35"
