"""Cross-table consistency: order totals, broken references, layer row counts, missed changes
and landing history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.frames import attach_one_row
from orderlake.sources.feeds import Feed


def order_total_reconciliation(orders: DataFrame, lines: DataFrame,
                               tolerance: str = "1.00") -> DataFrame:
    """Orders whose total differs from the sum of their line totals by more than ``tolerance``.

    Lines are summed per order first (partial aggregation), then joined to the orders. Orders
    without lines, with a NULL total or with only NULL line totals give no row.
    """
    sums = lines.groupBy("order_id").agg(F.sum("line_total_calc").alias("lines_total"))
    joined = orders.select("order_id", "order_number", "total_amount").join(sums, "order_id")
    diff = F.col("total_amount") - F.col("lines_total")
    return (joined.withColumn("difference", diff)
            .where(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(10,2)"))
            .select("order_id", "order_number", "total_amount", "lines_total", "difference"))


def missing_references(children: DataFrame, child_key: str, ref_column: str, parents: DataFrame,
                       parent_key: str, relation: str) -> DataFrame:
    """Children whose ``ref_column`` matches no parent key, as (relation, child, missing id).

    Both sides reach the anti join straight from their shuffle, so that adaptive execution can
    split a reference that very many children share.
    """
    keys = parents.select(F.col(parent_key).alias(ref_column))
    return (children.select(child_key, ref_column).join(keys, ref_column, "left_anti")
            .select(F.lit(relation).alias("relation"),
                    F.col(child_key).cast("bigint").alias("child_id"),
                    F.col(ref_column).cast("bigint").alias("missing_id")))


def layer_row_counts(feed: Feed, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row: landed rows, distinct keys and silver rows of a feed; silver may not exceed
    bronze."""
    landed = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"),
                        F.count_distinct(feed.key).alias("distinct_keys"))
    current = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    return (attach_one_row(landed, current)
            .select(F.lit(feed.name).alias("table_name"), "bronze_rows", "distinct_keys",
                    "silver_rows",
                    F.when(F.col("silver_rows") <= F.col("bronze_rows"), "PASS").otherwise("FAIL")
                    .alias("status")))


def mark_steps(marks: DataFrame) -> DataFrame:
    """Per table, the greatest stored mark among loads that ran at or before each load time.

    One row per table and distinct ``last_run_at``: ``covered`` is the running maximum of
    ``last_watermark`` over loads with ``last_run_at <= run_at``, valid for landing times in
    ``(run_at, next_run]`` (``next_run`` NULL for the last load). The mark history is small: one
    row per load.
    """
    loads = (marks.where(F.col("last_run_at").isNotNull())
             .groupBy("table_name", F.col("last_run_at").alias("run_at"))
             .agg(F.max("last_watermark").alias("wm")))
    by_time = Window.partitionBy("table_name").orderBy("run_at")
    return (loads.withColumn("covered", F.max("wm").over(
                by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("next_run", F.lead("run_at").over(by_time))
            .drop("wm"))


def _mark_lookups(marks: DataFrame) -> list[tuple[DataFrame, Column]]:
    """The steps of ``mark_steps`` by landing day and the last, open-ended ones, each with the condition
    under which a row (with its landing ``_day``) is behind them. No row is behind steps of both kinds."""
    steps = mark_steps(marks)
    bounded = steps.where(F.col("next_run").isNotNull()).withColumn(
        "day", F.explode(F.sequence(F.to_date("run_at"), F.to_date("next_run"))))
    last = steps.where(F.col("next_run").isNull())
    b = bounded.select(F.col("table_name").alias("_t"), F.col("day").alias("_d"), "run_at",
                       "next_run", "covered")
    in_step = ((F.col("table_name") == F.col("_t")) & (F.col("_day") == F.col("_d"))
               & (F.col("landed_at") > F.col("run_at")) & (F.col("landed_at") <= F.col("next_run"))
               & (F.col("covered") >= F.col("last_modified")))
    l_steps = last.select(F.col("table_name").alias("_t"), F.col("run_at").alias("_r"),
                          F.col("covered").alias("_c"))
    after_last = ((F.col("table_name") == F.col("_t")) & (F.col("landed_at") > F.col("_r"))
                  & (F.col("_c") >= F.col("last_modified")))
    return [(b, in_step), (F.broadcast(l_steps), after_last)]


def behind_marks(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows that landed after a load whose stored mark already covered their change time.

    ``rows`` has ``table_name``, ``last_modified``, ``landed_at`` and any other columns. A row is missed when some
    mark of its table has ``last_watermark >= last_modified`` and ``last_run_at < landed_at``,
    that is, when the greatest mark of the loads that ran before the row landed is at least its
    change time. That is an as-of lookup into the small step table of ``mark_steps``: each step
    is spread over the landing days it covers and joined on (table, landing day), so a row meets
    only the one or two steps of its day instead of the whole mark history. The last step per
    table, open-ended, is joined on the table alone. Every input row is kept once per occurrence.
    """
    candidates = rows.where(F.col("last_modified").isNotNull() & F.col("landed_at").isNotNull())
    keyed = candidates.withColumn("_day", F.to_date("landed_at"))
    return union_all([keyed.join(steps, behind, "left_semi") for steps, behind in _mark_lookups(marks)]).drop("_day")


def ahead_of_marks(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """All rows that are not ``behind_marks``, which loads did take, also those without a change or landing
    time. The rows stay where they are: nothing but the steps is moved."""
    kept = rows.withColumn("_day", F.to_date("landed_at"))
    for steps, behind in _mark_lookups(marks):
        kept = kept.join(steps, behind, "left_anti")
    return kept.drop("_day")


def missed_late_changes(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows (``table_name, key_id, last_modified, landed_at``) ``behind_marks``, with their delay."""
    missed = behind_marks(rows, marks)
    micros = F.timestamp_diff("MICROSECOND", F.col("last_modified"), F.col("landed_at"))
    return missed.select("table_name", "key_id", "last_modified", "landed_at",
                         F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``key``, ``effect`` for every key whose row differs between two states of a table.

    Both have the same columns and one row per key. ``added``: only ``after`` has the key;
    ``removed``: only ``before`` has it; ``changed``: any other column differs, where two NULLs are equal.
    """
    values = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*values).alias("_old"))
    new = after.select(key, F.struct(*values).alias("_new"))
    effect = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed"))
    return old.join(new, key, "full_outer").select(key, effect.alias("effect")).where("effect is not null")


def lacking_copies(wanted: DataFrame, present: DataFrame) -> DataFrame:
    """The rows of ``wanted`` that ``present`` lacks, each as often as it lacks it.

    Equal rows are counted, not matched one by one, so a row repeated very often is one row before it
    is shuffled. Rows are compared by a SHA-256 digest of all columns of ``wanted``; ``wanted`` is read
    twice and should be small next to ``present``.
    """
    columns = wanted.columns
    digest = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    counted = wanted.groupBy(*columns).agg(F.count(F.lit(1)).alias("_wanted")).withColumn("_digest", digest)
    found = (present.select(digest.alias("_digest")).join(counted.select("_digest"), "_digest", "left_semi")
             .groupBy("_digest").agg(F.count(F.lit(1)).alias("_present")))
    missing = F.col("_wanted") - F.coalesce("_present", F.lit(0))
    return (counted.join(found, "_digest", "left").where(missing > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), missing.cast("int")))).select(*columns))


def landing_history(rows: DataFrame) -> DataFrame:
    """Per feed and landing day: rows, distinct keys, first and last landing time.

    ``rows`` has ``table_name, key_id, landed_at``.
    """
    return (rows.groupBy("table_name", F.to_date("landed_at").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("rows_landed"),
                 F.count_distinct("key_id").alias("distinct_keys"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at")))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
