"""Accounts of one person, against a plain union of sets."""

import random
from collections import Counter

import pytest

from orderlake.functions.text import EMAIL_PATTERN
from orderlake.operators.identities import persons
from orderlake.plans.common import materialized
from orderlake.plans.customers import customer_identities


def union(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for account, value in pairs:
        a = find(account)
        if value is not None:
            b = find(("value", value))
            root[b] = a
    smallest = {}
    for account, _ in pairs:
        smallest[find(account)] = min(account, smallest.get(find(account), account))
    found = {account: smallest[find(account)] for account, _ in pairs}
    sizes = Counter(found.values())
    return sorted((account, person, sizes[person]) for account, person in found.items())


def check(spark, pairs):
    rows = persons(spark.createDataFrame(pairs, "id long, email string"), "id", "email", materialized).collect()
    assert sorted(map(tuple, rows)) == union(pairs)


def test_long_chain_and_common_value(spark):
    """A chain of 200 accounts in random order, and 300 accounts with one address."""
    ids = random.Random(1).sample(range(1000), 200)
    chain = [(a, f"c{i + d}") for i, a in enumerate(ids) for d in (0, 1)]
    check(spark, chain + [(5000 + i, "shared") for i in range(300)] + [(9000, None), (9001, None), (9001, None)])


def test_random_links_and_no_links(spark):
    draw = random.Random(2)
    check(spark, [(draw.randrange(300), f"e{draw.randrange(260)}") for _ in range(330)])
    check(spark, [(1, None), (2, "a")])
    assert persons(spark.createDataFrame([], "id long, email string"), "id", "email", materialized).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_accounts(spark, data_root, folder):
    import re
    source = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{source}/crm_customers.parquet").select("customer_id", "email").collect()
    clean = lambda e: None if e is None else e.strip(" ").lower()
    pairs = [(r.customer_id, e if (e := clean(r.email)) and re.search(EMAIL_PATTERN, e, re.ASCII) else None) for r in rows]
    assert sorted(map(tuple, customer_identities(spark, source).collect())) == union(pairs)
