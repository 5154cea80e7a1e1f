"""Products that share baskets.

A basket of n products has n * (n - 1) / 2 pairs. Large baskets are therefore cut into blocks of
products, and each pair of blocks is paired up in a task of its own. Counts are summed before and after
the shuffle, so a product that is in very many baskets costs no single task more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 100  # products of a basket that are paired up together, about


def _pairs(members: Column, allowed) -> Column:
    """Every two elements of an array, in its order, for which ``allowed`` holds."""
    with_later = lambda x, i: F.transform(F.filter(F.slice(members, i + 2, F.size(members)), lambda y: allowed(x, y)),
                                          lambda y: F.struct(x["product_id"].alias("product_a"),
                                                             y["product_id"].alias("product_b")))
    return F.flatten(F.transform(members, with_later))


def basket_pairs(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """``product_a`` < ``product_b`` for every two products of every basket.

    ``items`` has distinct rows order_id, product_id. It is read more than once, so give stored rows.
    """
    large = (items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
             .select("order_id", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    member = F.sort_array(F.collect_list(F.struct("product_id", "own")))
    small = (items.join(large, "order_id", "left_anti").withColumn("own", F.lit(0))
             .groupBy("order_id").agg(member.alias("members"))
             .select(F.inline(_pairs(F.col("members"), lambda x, y: F.lit(True)))))
    # A product goes to the meeting of its own block with every block. Two of one block meet in all of
    # these, and count only where the block meets itself.
    met = (items.join(large, "order_id").withColumn("own", F.pmod(F.hash("product_id"), "blocks"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .groupBy("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
           .agg(member.alias("members")))
    allowed = lambda x, y: (x["own"] != y["own"]) | (F.col("low") == F.col("high"))
    return small.unionByName(met.select(F.inline(_pairs(F.col("members"), allowed))))


def bought_together(items: DataFrame, least: int = 3, block: int = BLOCK) -> DataFrame:
    """Pairs of products that share at least ``least`` baskets, with confidence both ways and lift.

    ``items`` has distinct rows order_id, product_id and is read more than once. Products in fewer
    baskets can't be in such a pair and are left out before any pairs are made.
    """
    baskets = items.select("order_id").distinct().count()
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    pairs = (basket_pairs(items.join(support.select("product_id"), "product_id", "left_semi"), block)
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= least))
    of = lambda side: support.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}"))
    together = F.col("orders_together").cast("double")
    return (pairs.join(of("a"), "product_a").join(of("b"), "product_b")
            .select("product_a", "product_b", "orders_together", (together / F.col("n_a")).alias("confidence_ab"),
                    (together / F.col("n_b")).alias("confidence_ba"),
                    (together * baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
