"""Groups of ids that are linked, directly or through others.

The links of a group are turned into a star around its smallest id by two steps in turn: every id points its
greater neighbours to the smallest id around it, then its smaller ones. The number of rounds grows with
the logarithm of the longest chain. No step collects an id's neighbours: each takes only their minimum and
joins it back, so one id may hold any share of all links.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Saved = Callable[[DataFrame], DataFrame]


def _links(rows: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links, from the greater id to the smaller."""
    return rows.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).where("id != root").distinct()


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root"))).first())


def smallest_linked(links: DataFrame, a: str, b: str, saved: Saved) -> DataFrame:
    """One row (``id``, ``root``) per id that is linked to a smaller one; ``root`` is its group's smallest.

    ``saved`` stores a table and returns it as stored; links are read several times a round.
    """
    links = saved(_links(links, a, b))
    before, mark = None, _mark(links)
    while mark != before:
        both = links.unionByName(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = saved(both.groupBy("id").agg(F.least("id", F.min("root")).alias("lowest")))
        links = saved(_links(both.where("root > id").join(lowest, "id"), "root", "lowest"))
        lowest = saved(links.groupBy("id").agg(F.min("root").alias("lowest")))
        links = saved(_links(links.join(lowest, "id"), "root", "lowest")
                      .unionByName(lowest.withColumnRenamed("lowest", "root")).distinct())
        before, mark = mark, _mark(links)
    return links


def persons(accounts: DataFrame, account: str, shared: str, saved: Saved) -> DataFrame:
    """Every ``account`` with the smallest account of its person (``person_id``) and how many that has.

    Accounts that ever had the same non-NULL value of ``shared`` are one person, over any number of steps.
    Each links to the smallest account of the value, so a common value makes no pairs.
    """
    pairs = saved(accounts.select(account, shared).distinct())
    first = saved(pairs.where(F.col(shared).isNotNull()).groupBy(shared)
                  .agg(F.min(account).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    roots = smallest_linked(pairs.join(first, shared), account, "_first", saved)
    found = saved(pairs.select(account).distinct().join(roots.withColumnRenamed("id", account), account, "left")
                  .select(account, F.coalesce("root", account).alias("person_id")))
    sizes = saved(found.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")))
    return found.join(sizes, "person_id").select(account, "person_id", "accounts")
