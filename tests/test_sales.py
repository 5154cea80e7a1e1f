"""Pairs of products and churn scores, on rows made up for the tests and on the test tables."""

from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlake.operators.baskets import bought_together
from orderlake.operators.churn import churn_scores
from orderlake.plans import sales

CUTOFF, UNTIL = datetime(2025, 10, 1), datetime(2026, 1, 1)


@pytest.mark.parametrize("block", [3, 100])
def test_pairs_of_large_baskets_and_frequent_products(spark, block):
    # Product 0 is in every second basket, and basket 1 holds every product.
    baskets = {o: {o % 7 + 1, o * 3 % 11 + 1, *([0] if o % 2 else [])} for o in range(2, 80)} | {1: set(range(40))}
    items = spark.createDataFrame([(o, p) for o, products in baskets.items() for p in products], "order_id long, product_id long")
    support = Counter(p for products in baskets.values() for p in products)
    together = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    expected = {(a, b): (n, n / support[a], n / support[b], n * len(baskets) / (support[a] * support[b]))
                for (a, b), n in together.items() if n >= 3}
    rows = bought_together(items, block=block).collect()
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows) and found.keys() == expected.keys()
    assert all(found[pair] == pytest.approx(expected[pair]) for pair in expected)


def test_churn_scores_rank_customers(spark, data_root):
    """The chance that a churned customer scores higher than a retained one, equal scores counting half."""
    rows = sales.churn_scores(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) >= 5000 and all(0 <= r.churn_score <= 1 for r in rows)
    ordered = sorted(rows, key=lambda r: r.churn_score)
    ranks, i = {}, 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j].churn_score == ordered[i].churn_score:
            j += 1
        ranks |= {r.customer_id: (i + j + 1) / 2 for r in ordered[i:j]}
        i = j
    gone = [r.customer_id for r in rows if r.churned]
    area = (sum(ranks[c] for c in gone) - len(gone) * (len(gone) + 1) / 2) / (len(gone) * (len(rows) - len(gone)))
    print("area", area)
    assert area >= 0.54


def test_later_orders_change_no_score(spark, sf001):
    from orderlake.operators import kpis
    from orderlake.operators.cleanse import orders_current
    orders = kpis.with_status(orders_current(spark.read.parquet(f"{sf001}/order_headers.parquet")), kpis.BOOKED)
    scores = lambda df: {r.customer_id: r.churn_score for r in churn_scores(df, CUTOFF, UNTIL).collect()}
    whole, past = scores(orders), scores(orders.where(F.col("order_date") < F.lit(CUTOFF)))
    assert whole.keys() == past.keys() and all(abs(whole[c] - past[c]) < 1e-6 for c in whole)


def test_churn_without_history(spark):
    schema = "customer_id long, order_date timestamp_ntz, total_amount decimal(12,2)"
    rows = [(1, datetime(2025, 9, 30), None), (2, datetime(2025, 11, 1), None), (1, datetime(2025, 12, 1), None)]
    found = churn_scores(spark.createDataFrame(rows, schema), CUTOFF, UNTIL).collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, None, False, 0.5)]
    assert churn_scores(spark.createDataFrame([], schema), CUTOFF, UNTIL).count() == 0


def test_sales_report_looks_up_products_once(spark, sf0001):
    # Only the first of several joins by product can split the lines of a product that is on very many.
    plan = sales.sales_by_store_and_category(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join" in line and "product_id" in line for line in plan.splitlines()) == 1
    assert "distinct" not in plan


def test_sales_levels_count_orders_and_customers_once(spark):
    # Made-up lines: orders over several categories, customers in several stores, and nulls of each.
    orders = [(o, 2025, o % 2 + 1, [None, 1, 2, 3][o % 4], [None, 7, 8][o // 4 % 3]) for o in range(60)]
    rows = [(*order, [None, "a", "b", "c"][(order[0] * n) % 4], 1, n, n) for order in orders for n in range(1, 5)]
    fact = spark.createDataFrame(rows, "order_id long, order_year int, order_month int, customer_id long, store_id long, "
                                       "category string, quantity int, revenue int, gross_profit int")
    groups = {}
    for order, year, month, customer, store, category, quantity, revenue, _ in rows:
        for totalled in sales.LEVELS:
            key = year, month, None if totalled & 2 else store, None if totalled & 1 else category, totalled
            groups.setdefault(key, []).append((order, customer, quantity, revenue))
    expected = {key: (len({r[0] for r in found}), len({r[1] for r in found} - {None}), sum(r[2] for r in found),
                      sum(r[3] for r in found)) for key, found in groups.items()}
    found = sales.sales_by_level(fact).collect()
    assert {tuple(r)[:5]: tuple(r)[5:9] for r in found} == expected and len(found) == len(expected)
