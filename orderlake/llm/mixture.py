"""Mixing sources to target weights with an exact splitting tree, in built-in Spark functions only.

Each source's documents are dealt into blocks by hash, and a source's target is met by drawing whole
blocks in a permuted order: as many full passes as fit, then blocks of one more pass while they fit.
The number of blocks each source contributes is its quota. A binary tree over the output shards
splits the quotas: at each node the left half's share follows the multivariate hypergeometric law,
as if all drawn blocks had been shuffled, and the right half gets the rest. So the shards have equal
numbers of blocks, random mixes, and add up to the exact quotas. Each shard takes the next
blocks of the source's permuted sequence, and its documents are shuffled locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import WORD, attach, full_text, read_documents, row_id, saved

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_REPEATS = 2
BLOCKS = 1024
LEVELS = 4  # of the splitting tree: 16 shards
PART_ROWS = 65_536  # rows of a shard that one task shuffles, in large corpora


def source_targets(sizes: DataFrame, share: float = MIX_SHARE, repeats: float = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with nth, weight and target.

    Sources weigh 5, 2, 1, repeating, by code point with null last, and share ``share`` times the
    total. No target exceeds ``repeats`` times its source's size; what it would exceed is shared
    among the others by weight. There is one row per source, so one task can order them.
    """
    everything = Window.partitionBy()
    rising = Window.orderBy("limit", "nth")
    before = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    return (sizes.withColumn("nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("nth") % len(WEIGHTS) + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(repeats)))
            .withColumn("limit", F.col("cap") / F.col("weight"))
            # Words per unit of weight if all sources of a lower limit are full; the greatest is right.
            .withColumn("level", (total * share - before) / weight_left)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .drop("cap", "limit", "level"))


def _log_factorial(n: Column) -> Column:
    n = n.cast("double")
    series = (n * F.log(n) - n + F.log(n * 6.283185307179586) / 2 + 1 / (n * 12) - 1 / (n * n * n * 360))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20.0)).cast("int")))).otherwise(series)


def _hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """The number of marked among ``drawn`` of ``total`` blocks, at the quantile ``chance``.

    Values over 12 standard deviations from the mean have no weight in double precision.
    """
    part = marked / F.greatest(total, F.lit(1))
    mean = drawn * part
    reach = F.sqrt(mean * (1 - part)) * 12 + 12
    low = F.greatest(F.lit(0), drawn - (total - marked), F.floor(mean - reach)).cast("long")
    high = F.least(marked, drawn, F.ceil(mean + reach)).cast("long")
    fixed = (_log_factorial(marked) + _log_factorial(total - marked) + _log_factorial(drawn)
             + _log_factorial(total - drawn) - _log_factorial(total))

    def step(seen: Column, k: Column) -> Column:
        mass = seen["mass"] + F.exp(seen["fixed"] - _log_factorial(k) - _log_factorial(marked - k)
                                    - _log_factorial(drawn - k) - _log_factorial(total - marked - drawn + k))
        return F.struct(seen["fixed"].alias("fixed"), mass.alias("mass"),
                        F.when(seen["mass"] < chance, k).otherwise(seen["value"]).alias("value"))

    start = F.struct(fixed.alias("fixed"), F.lit(0.0).alias("mass"), low.alias("value"))
    return F.aggregate(F.sequence(low, high), start, step, lambda seen: seen["value"])


def split_quotas(quotas: DataFrame, levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """``quotas`` (one row: quota, an array of block counts) dealt out to 2**levels shards.

    Returns shard and quota; the shards' quotas add up to the given ones.
    """
    nodes = quotas.select(F.lit(1).cast("long").alias("node"), "quota")
    empty = F.array().cast("array<bigint>")
    for _ in range(levels):
        def draw(state: Column, item: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), state["node"], F.size(state["taken"])),
                            F.lit(1 << 52)) / float(1 << 52)
            value = _hypergeometric(state["total"], item, state["left"], chance)
            return F.struct(state["node"].alias("node"), (state["total"] - item).alias("total"),
                            (state["left"] - value).alias("left"),
                            F.array_append(state["taken"], value).alias("taken"))

        total = F.aggregate("quota", F.lit(0).cast("long"), lambda a, b: a + b)
        start = F.struct("node", total.alias("total"), F.floor(total / 2).cast("long").alias("left"),
                         empty.alias("taken"))
        nodes = (nodes.withColumn("half", F.aggregate("quota", start, draw, lambda s: s["taken"]))
                 .select("node", F.posexplode(F.array("half", F.zip_with("quota", "half", lambda a, b: a - b))))
                 .select((F.col("node") * 2 + F.col("pos")).alias("node"), F.col("col").alias("quota")))
    return nodes.select((F.col("node") - (1 << levels)).cast("int").alias("shard"), "quota")


def plan_mixture(docs: DataFrame, blocks: int = BLOCKS, levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, copies, shards.

    ``size`` counts the text's words (null: 0), ``target`` is its source's, ``copies`` (0 to 2) is how
    often the mixture holds the document, ``taken`` is size times copies, and ``shards`` lists the
    output shard of each copy. A null source is a source of its own. An empty table gives no rows;
    other columns are ignored. Equal inputs and seeds give equal mixtures.
    """
    sized = saved(docs.select(
        "doc_id", "source", F.regexp_count(full_text(), F.lit(WORD)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)).alias("block")))
    block_sizes = sized.groupBy("source_key", "source", "block").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows"))
    order = lambda turn: F.xxhash64(F.lit(seed), F.lit(turn), "source_key", "block")
    permuted = lambda turn: F.sort_array(F.collect_list(F.struct(order(turn).alias("place"), "block", "words")))
    by_source = saved(block_sizes.groupBy("source_key", "source").agg(
        F.sum("words").alias("source_size"), F.sum("rows").alias("rows"),
        *(permuted(turn).alias(f"pass{turn}") for turn in range(MOST_REPEATS + 1))))
    targets = source_targets(by_source.select("source_key", "source", "source_size", "rows"))
    passes = F.floor(F.try_divide("target", "source_size"))

    def fill(seen: Column, item: Column) -> Column:
        fits = seen["words"] + item["words"] <= F.col("rest")
        return F.when(fits, F.struct((seen["words"] + item["words"]).alias("words"),
                                     F.array_append(seen["blocks"], item["block"]).alias("blocks"))).otherwise(seen)

    none = F.struct(F.lit(0).cast("long").alias("words"), F.array().cast("array<bigint>").alias("blocks"))
    whole = [F.when(F.col("passes") > turn, F.col(f"pass{turn}.block")).otherwise(F.array().cast("array<bigint>"))
             for turn in range(MOST_REPEATS)]
    drawn = saved(by_source.drop("source", "source_size", "rows").join(targets, "source_key")
                  .withColumn("passes", F.coalesce(passes, F.lit(0)))
                  .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
                  .withColumn("more", F.when(F.col("rest") > 0, F.aggregate(
                      f"pass{MOST_REPEATS}", none, fill, lambda seen: seen["blocks"]))
                      .otherwise(F.array().cast("array<bigint>")))
                  .select("source_key", "source_size", "target", "rows", "nth",
                          F.concat(*whole, "more").alias("draws")))
    quotas = drawn.agg(F.transform(F.sort_array(F.collect_list(F.struct("nth", F.size("draws").alias("n")))),
                                   lambda x: x["n"].cast("long")).alias("quota"))
    earlier = Window.partitionBy("nth").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = (split_quotas(quotas, levels, seed).select("shard", F.posexplode("quota").alias("nth", "n"))
              .withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("n > 0")
              .select("nth", "shard", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("place")))
    taken = (drawn.select("source_key", "nth", F.posexplode("draws").alias("place", "block"))
             .join(places, ["nth", "place"]).groupBy("source_key", "block")
             .agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    copies = F.coalesce(F.size("shards"), F.lit(0))
    rows = sized.join(taken, ["source_key", "block"], "left").withColumn(
        "copies", F.when(F.col("shards").isNull(), 0).otherwise(copies))
    return (attach(saved(rows.drop("source", "block")), drawn.select("source_key", "source_size", "target", "rows"),
                   "source_key", "rows")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "copies", F.coalesce("shards", F.array().cast("array<int>")).alias("shards")))


def documents_mixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the mixture takes each document, and into which output shards."""
    return plan_mixture(read_documents(spark, source_dir))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mixture itself: every document as often as it is taken, shuffled within its shard.

    Each shard is spread over more tasks the more rows there are. A null text has size 0, and a null source is
    a source of its own. A null id counts as the least, and rows with the same id are taken equally often.
    An empty table stays empty; further columns may have any names.
    """
    plan = plan_mixture(docs.select(row_id().alias("doc_id"), "text", "source"))
    copies = (plan.groupBy("doc_id").agg(F.max("shards").alias("shards"))
              .select("doc_id", F.posexplode("shards").alias("copy", "shard")))
    parts = docs.count() // (PART_ROWS << LEVELS) + 64
    turn = F.xxhash64("doc_id", "copy")
    return (docs.select(F.struct("*").alias("row"), row_id().alias("doc_id")).join(copies, "doc_id")
            .repartition("shard", F.pmod(turn, F.lit(parts))).sortWithinPartitions("shard", turn).select("row.*"))
