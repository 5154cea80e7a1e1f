"""Upserts and type 2 history as joins and windows (no MERGE statement needed).

* ``upsert``            - matched keys take every source value, new keys are inserted, nothing is
                          deleted.
* ``upsert_newest``     - the same, but a source row replaces a stored one only when it is a newer
                          version (safe for replays and late arrivals).
* ``scd2_merge``        - apply one batch to a type 2 table: open, close-and-open, or update in
                          place, in one pass over a full outer join of current rows and batch.
* ``scd2_from_history`` - build the whole type 2 history from a change feed with windows, which
                          equals applying the feed batch by batch in time order.
* ``change_log``        - per key in a new load, the new key or tracked-attribute change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.dedup import latest_per_key

SCD2_COLUMNS = ["effective_start_date", "effective_end_date", "is_current", "scd_version"]


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows by the source row and insert new keys; nothing is deleted.

    Columns the source lacks are carried over from the matched stored row (NULL for new keys);
    columns only the source has are added, older rows getting NULL.
    """
    if target is None:
        return source
    carried = [c for c in target.columns if c not in source.columns]
    if carried:
        source = source.join(target.select(*keys, *carried), list(keys), "left")
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def upsert_newest(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                  version_order: Sequence[str], small_batch: bool = False) -> DataFrame:
    """Upsert where the greatest version by ``version_order`` wins, stored or incoming.

    Re-applying a batch, or applying an older version after a newer one, changes nothing.
    With ``small_batch`` only the stored rows whose keys occur in the batch are ranked against
    it; the others pass through an anti join (adaptive execution can broadcast the batch keys
    into both joins, so the stored table is not shuffled).
    """
    if target is None:
        return latest_per_key(source, keys, version_order)
    if not small_batch:
        return latest_per_key(target.unionByName(source, allowMissingColumns=True), keys,
                              version_order)
    batch_keys = source.select(*keys).distinct()
    touched = target.join(batch_keys, list(keys), "left_semi")
    kept = target.join(batch_keys, list(keys), "left_anti")
    ranked = latest_per_key(touched.unionByName(source, allowMissingColumns=True), keys,
                            version_order)
    return kept.unionByName(ranked, allowMissingColumns=True)


def _changed(left_prefix: str, right_prefix: str, tracked: Sequence[str]) -> Column:
    """True when any tracked column differs, NULL-safely."""
    diffs = [~F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}")) for c in tracked]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def scd2_merge(history: DataFrame | None, batch: DataFrame, key: str, tracked: Sequence[str],
               effective_at: Column, stamp: dict[str, Column] | None = None,
               version_column: str | None = None, deleted: Column | None = None,
               small_batch: bool = False) -> DataFrame:
    """Apply one batch (one row per key) to a type 2 table.

    * A new key opens version 1 at ``effective_at``; one with closed versions only opens the next.
    * A key whose tracked columns differ (NULL-safely) from its current version closes that
      version at ``effective_at`` and opens version + 1 with the batch values, in the same pass.
    * Otherwise the current version takes every batch value in place, keeping its version number
      and start.
    * Keys absent from the batch, and closed versions, are untouched.
    * With ``version_column`` (a change time), a batch row older than the current version is
      ignored, so a late or replayed row never rolls history back.
    * With ``deleted`` (a boolean expression over the batch row, such as an erasure flag), a
      deleted key's current version is closed at ``effective_at`` and no version is opened; a
      deleted new key adds nothing.

    ``stamp`` adds lineage columns (run id, write time) to every row this batch writes.

    By default current rows and batch meet in one full outer join, which shuffles both. With
    ``small_batch`` (a day's changes, a micro-batch) they meet in an inner join and two anti
    joins instead: adaptive execution can broadcast the batch into the first two, so current
    rows are not shuffled, and finding new keys shuffles only the current keys. Both give the
    same history.
    """
    stamp = stamp or {}
    value_columns = [c for c in batch.columns]
    batch = batch.withColumns({"_effective_at": effective_at,
                               "_deleted": F.coalesce(deleted, F.lit(False))
                               if deleted is not None else F.lit(False)})
    out_columns = value_columns + SCD2_COLUMNS + list(stamp)

    def opened(prefix: str, version: Column, start: Column) -> Column:
        fields = [F.col(f"{prefix}{c}").alias(c) for c in value_columns]
        fields += [start.alias("effective_start_date"),
                   F.lit(None).cast("timestamp_ntz").alias("effective_end_date"),
                   F.lit(True).alias("is_current"), version.cast("int").alias("scd_version")]
        fields += [col.alias(name) for name, col in stamp.items()]
        return F.struct(*fields)

    if history is None:
        rows = batch.where(~F.col("_deleted")).select(
            opened("", F.lit(1), F.col("_effective_at")).alias("r"))
        return rows.select("r.*").select(*out_columns)

    for name in stamp:
        if name not in history.columns:
            history = history.withColumn(name, F.lit(None).cast("string"))
    closed = history.where(~F.col("is_current")).select(*out_columns)
    current = history.where(F.col("is_current")).select(*out_columns)
    closed_versions = (closed.select(key, "scd_version").join(batch.select(key), key, "left_semi")
                       .groupBy(key).agg(F.max("scd_version").alias("_closed_version")))
    batch = batch.join(closed_versions, key, "left")

    cur = current.select([F.col(c).alias(f"c_{c}") for c in out_columns])
    new = batch.select([F.col(c).alias(f"b_{c}") for c in batch.columns])
    on = F.col(f"c_{key}") == F.col(f"b_{key}")
    if small_batch:
        joined = cur.join(new, on, "inner")
        untouched = current.join(batch.select(key), key, "left_anti")
        fresh = (new.join(current.select(F.col(key).alias(f"c_{key}")), on, "left_anti")
                 .select(*[F.lit(None).cast(t).alias(f"c_{c}") for c, t in current.dtypes
                           if c != key],
                         F.lit(None).cast(dict(current.dtypes)[key]).alias(f"c_{key}"), "*"))
        joined = joined.unionByName(fresh)
    else:
        joined = cur.join(new, on, "full_outer")
        untouched = None

    has_cur = F.col(f"c_{key}").isNotNull()
    has_new = F.col(f"b_{key}").isNotNull()
    stale = F.lit(False)
    if version_column:
        stale = F.coalesce(F.col(f"b_{version_column}") < F.col(f"c_{version_column}"),
                           F.lit(False))
    changed = _changed("c_", "b_", tracked)

    keep_current = F.struct(*[F.col(f"c_{c}").alias(c) for c in out_columns])
    close_current = F.struct(
        *[F.col(f"c_{c}").alias(c) for c in value_columns],
        F.col("c_effective_start_date").alias("effective_start_date"),
        F.col("b__effective_at").alias("effective_end_date"),
        F.lit(False).alias("is_current"),
        F.col("c_scd_version").alias("scd_version"),
        *[col.alias(name) for name, col in stamp.items()])
    update_in_place = opened("b_", F.col("c_scd_version"), F.col("c_effective_start_date"))
    open_next = opened("b_", F.col("c_scd_version") + 1, F.col("b__effective_at"))
    open_first = opened("b_", F.coalesce("b__closed_version", F.lit(0)) + 1, F.col("b__effective_at"))

    is_deleted = F.col("b__deleted")
    nothing = F.filter(F.array(open_first), lambda _: F.lit(False))
    versions = (
        F.when(~has_new | (has_cur & stale), F.array(keep_current))
         .when(~has_cur & is_deleted, nothing)
         .when(~has_cur, F.array(open_first))
         .when(is_deleted, F.array(close_current))
         .when(changed, F.array(close_current, open_next))
         .otherwise(F.array(update_in_place)))
    merged = joined.select(F.inline(versions)).select(*out_columns)
    result = closed.unionByName(merged)
    return result.unionByName(untouched) if untouched is not None else result


def scd2_from_history(rows: DataFrame, key: str, tracked: Sequence[str], time_column: str,
                      stamp: dict[str, Column] | None = None) -> DataFrame:
    """Type 2 history from change rows, at most one per key and batch, in ``time_column`` order.

    Equivalent to applying the batches one after another with ``scd2_merge`` using each row's
    change time as the effective time: a row opens a new version when its tracked columns differ
    from the previous row's (the current version always carries the latest tracked values), and
    otherwise updates the current version in place. Two windows over the key replace the
    sequential loop, so the work is spread over all keys in one stage.
    """
    stamp = stamp or {}
    value_columns = list(rows.columns)
    by_key = Window.partitionBy(key).orderBy(F.col(time_column).asc())
    prev = {c: F.lag(F.col(c)).over(by_key) for c in tracked}
    first_row = F.lag(F.lit(1)).over(by_key).isNull()
    any_change = None
    for c in tracked:
        d = ~F.col(c).eqNullSafe(prev[c])
        any_change = d if any_change is None else (any_change | d)
    flagged = rows.withColumn("_opens", F.when(first_row | any_change, 1).otherwise(0))
    running = Window.partitionBy(key).orderBy(F.col(time_column).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    versioned = flagged.withColumn("scd_version", F.sum("_opens").over(running).cast("int"))

    per_version = Window.partitionBy(key, "scd_version")
    last_in_version = per_version.orderBy(F.col(time_column).desc())
    collapsed = (versioned
                 .withColumn("effective_start_date", F.min(time_column).over(per_version))
                 .withColumn("_rank", F.row_number().over(last_in_version))
                 .where(F.col("_rank") == 1))
    next_start = F.lead("effective_start_date").over(
        Window.partitionBy(key).orderBy("scd_version"))
    result = (collapsed.withColumn("effective_end_date", next_start)
              .withColumn("is_current", F.col("effective_end_date").isNull()))
    result = result.withColumns(stamp) if stamp else result
    return result.select(*value_columns, *SCD2_COLUMNS, *stamp)


def change_log(previous: DataFrame, current: DataFrame, key: str, tracked: Sequence[str],
               detected_at: Column) -> DataFrame:
    """Per key of ``current``: a ``NEW`` key, or an ``SCD2`` change with old and new values.

    ``changed_columns`` lists the differing tracked columns in ``tracked`` order (all of them for
    a new key); ``old_values`` and ``new_values`` are JSON objects over those columns, with JSON
    null for NULL. Keys without a tracked change give no row.
    """
    prev = previous.select(F.col(key).alias("_pk"), *[F.col(c).alias(f"o_{c}") for c in tracked])
    cur = current.select(key, *[F.col(c).alias(f"n_{c}") for c in tracked])
    joined = cur.join(prev, cur[key] == prev["_pk"], "left")
    is_new = F.col("_pk").isNull()
    names = F.array(*[
        F.when(is_new | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in tracked])
    changed = F.filter(names, lambda x: x.isNotNull())

    def as_json(prefix: str) -> Column:
        values = F.map_from_arrays(F.array(*[F.lit(c) for c in tracked]),
                                   F.array(*[F.col(f"{prefix}{c}").cast("string") for c in tracked]))
        kept = F.map_filter(values, lambda k, v: F.array_contains(F.col("changed_columns"), k))
        return F.to_json(kept)

    return (joined.withColumn("changed_columns", changed)
            .where(F.size("changed_columns") > 0)
            .select(key,
                    F.when(is_new, F.lit("NEW")).otherwise(F.lit("SCD2")).alias("change_type"),
                    "changed_columns",
                    F.when(is_new, F.lit(None).cast("string")).otherwise(as_json("o_"))
                     .alias("old_values"),
                    as_json("n_").alias("new_values"),
                    detected_at.alias("detected_at")))
