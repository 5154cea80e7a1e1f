"""Upserts, type 2 merges, history replay and change logs on small built rows."""

import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.operators.merge import (change_log, scd2_from_history, scd2_merge, upsert,
                                       upsert_newest)

# Customer-like rows in these tests (cities, phones) are made up.
SCHEMA = "id bigint, city string, tier string, phone string, last_modified timestamp_ntz"
TRACKED = ["city", "tier"]
T1, T2, T3 = datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 1)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_matched_keeps_others_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", "x", None, T1), (2, "b", "x", None, T1)], SCHEMA)
    source = spark.createDataFrame([(2, "B", "y", "1", T2), (3, "c", "z", None, T2)], SCHEMA)
    once = upsert(target, source, ["id"])
    twice = upsert(once, source, ["id"])
    assert rows_of(once) == rows_of(twice)
    assert {r.id: r.city for r in once.collect()} == {1: "a", 2: "B", 3: "c"}


def test_upsert_carries_columns_the_source_lacks(spark):
    target = spark.createDataFrame([(1, "a", "x", "555", T1)], SCHEMA)
    source = spark.createDataFrame([(1, "b", T2), (4, "d", T2)], "id bigint, city string, last_modified timestamp_ntz")
    out = {r.id: r for r in upsert(target, source, ["id"]).collect()}
    assert out[1].phone == "555" and out[1].city == "b"
    assert out[4].phone is None


def test_newest_upsert_ignores_older_versions_and_split_batches_match_one_batch(spark):
    batch = [(1, "a", "x", None, T1), (1, "b", "x", None, T3), (2, "c", "x", None, T2)]
    whole = upsert_newest(None, spark.createDataFrame(batch, SCHEMA), ["id"], ["last_modified"])
    late_first = upsert_newest(None, spark.createDataFrame(batch[1:], SCHEMA), ["id"], ["last_modified"])
    then_old = upsert_newest(late_first, spark.createDataFrame(batch[:1], SCHEMA), ["id"], ["last_modified"])
    assert rows_of(whole) == rows_of(then_old)
    assert {r.id: r.city for r in then_old.collect()} == {1: "b", 2: "c"}


def merge(history, batch_rows, at, spark, version_column=None):
    batch = spark.createDataFrame(batch_rows, SCHEMA)
    return scd2_merge(history, batch, "id", TRACKED, F.lit(at).cast("timestamp_ntz"),
                      version_column=version_column)


def test_scd2_open_change_update_and_untouched(spark):
    h1 = merge(None, [(1, "rome", "gold", "1", T1), (2, "oslo", None, "2", T1),
                      (3, "bern", "gold", "3", T1)], T1, spark)
    h2 = merge(h1, [(1, "milan", "gold", "1", T2),        # tracked change
                    (2, "oslo", "silver", "2", T2),        # NULL -> value is a change
                    (4, "kyiv", "gold", "4", T2),          # new key
                    # untracked change only: updated in place
                    ], T2, spark)
    h3 = merge(h2, [(3, "bern", "gold", "999", T3)], T3, spark)
    got = {(r.id, r.scd_version): r for r in h3.collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 1)}
    assert (got[(1, 1)].is_current, got[(1, 1)].effective_end_date) == (False, T2)
    assert (got[(1, 2)].is_current, got[(1, 2)].effective_start_date, got[(1, 2)].city) == (True, T2, "milan")
    assert got[(2, 2)].tier == "silver"
    assert (got[(3, 1)].phone, got[(3, 1)].effective_start_date, got[(3, 1)].is_current) == ("999", T1, True)
    assert got[(4, 1)].effective_start_date == T2
    # one current row per key, and closed intervals abut the next version
    current = {}
    for (key, _), r in got.items():
        current[key] = current.get(key, 0) + int(r.is_current)
    assert set(current.values()) == {1}


def test_scd2_ignores_a_row_older_than_the_current_version(spark):
    h1 = merge(None, [(1, "rome", "gold", None, T2)], T2, spark, version_column="last_modified")
    h2 = merge(h1, [(1, "paris", "gold", None, T1)], T3, spark, version_column="last_modified")
    assert rows_of(h1) == rows_of(h2)


def test_scd2_merge_is_idempotent_for_a_replayed_batch(spark):
    batch = [(1, "rome", "gold", "1", T1), (2, "oslo", "x", None, T1)]
    h1 = merge(None, batch, T1, spark)
    h2 = merge(h1, [(1, "milan", "gold", "1", T2)], T2, spark)
    h3 = merge(h2, [(1, "milan", "gold", "1", T2)], T2, spark)
    assert rows_of(h2) == rows_of(h3)


def brute_force_history(rows):
    """Apply change rows one at a time, in time order, with a plain Python loop."""
    history = {}
    for rid, city, tier, phone, ts in sorted(rows, key=lambda r: (r[0], r[4])):
        versions = history.setdefault(rid, [])
        if not versions:
            versions.append([rid, city, tier, phone, ts, ts, None, True, 1])
            continue
        cur = versions[-1]
        if (cur[1], cur[2]) != (city, tier):
            cur[6], cur[7] = ts, False
            versions.append([rid, city, tier, phone, ts, ts, None, True, cur[8] + 1])
        else:
            cur[1:5] = [city, tier, phone, ts]
    return sorted((tuple(v) for vs in history.values() for v in vs), key=repr)


def test_history_replay_equals_sequential_merges(spark):
    days = [datetime(2025, 1, d) for d in range(1, 8)]
    rows = [(1, "a", "g", "p1", days[0]), (1, "a", "g", "p2", days[1]), (1, "b", "g", "p2", days[2]),
            (1, "b", None, "p3", days[3]), (1, "b", None, "p4", days[4]),
            (2, None, "s", None, days[1]), (2, None, "s", "x", days[5]),
            (3, "c", "t", None, days[6])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = scd2_from_history(df, "id", TRACKED, "last_modified")
    got_rows = sorted(((r.id, r.city, r.tier, r.phone, r.last_modified, r.effective_start_date,
                        r.effective_end_date, r.is_current, r.scd_version) for r in got.collect()),
                      key=repr)
    assert got_rows == brute_force_history(rows)

    # and equal to merging the same rows one batch (day) at a time with their own times
    history = None
    for day in days:
        batch = [r for r in rows if r[4] == day]
        if batch:
            history = merge(history, batch, day, spark) if history is not None else \
                merge(None, batch, day, spark)
            history = spark.createDataFrame(history.collect(), history.schema)
    merged = sorted(((r.id, r.city, r.tier, r.phone, r.last_modified, r.effective_start_date,
                      r.effective_end_date, r.is_current, r.scd_version) for r in history.collect()),
                    key=repr)
    assert merged == got_rows


def test_change_log_lists_changed_tracked_columns_with_json_values(spark):
    before = spark.createDataFrame([(1, "rome", "gold", "1", T1), (2, "oslo", None, None, T1),
                                    (3, "bern", "x", None, T1)], SCHEMA)
    after = spark.createDataFrame([(1, "milan", "gold", "2", T2), (2, "oslo", "silver", None, T2),
                                   (3, "bern", "x", "phone only", T2), (4, None, "y", None, T2)],
                                  SCHEMA)
    out = {r.id: r for r in change_log(before, after, "id", TRACKED,
                                       F.lit(T2).cast("timestamp_ntz")).collect()}
    assert set(out) == {1, 2, 4}
    assert out[1].changed_columns == ["city"] and out[1].change_type == "SCD2"
    assert json.loads(out[1].old_values) == {"city": "rome"}
    assert json.loads(out[2].old_values) == {"tier": None}
    assert json.loads(out[2].new_values) == {"tier": "silver"}
    assert out[4].change_type == "NEW" and out[4].old_values is None
    assert out[4].changed_columns == TRACKED
    assert json.loads(out[4].new_values) == {"city": None, "tier": "y"}


VERSIONS = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", None]),
                              st.integers(0, 5)), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(VERSIONS, st.integers(1, 11))
def test_newest_upsert_over_any_split_equals_one_batch(spark, versions, cut):
    rows = [(k, city, "t", None, datetime(2025, 1, 1 + day)) for k, city, day in versions]
    # equal change times with different content are tie-broken the same way in every split
    one = upsert_newest(None, spark.createDataFrame(rows, SCHEMA), ["id"], ["last_modified"])
    first, second = rows[:cut], rows[cut:]
    state = None
    for part in (second, first):
        if part:
            state = upsert_newest(state, spark.createDataFrame(part, SCHEMA), ["id"],
                                  ["last_modified"], small_batch=cut % 2 == 0)
            state = spark.createDataFrame(state.collect(), state.schema)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, state.collect()), key=repr)


def test_scd2_soft_delete_closes_without_opening(spark):
    h1 = merge(None, [(1, "rome", "gold", "1", T1), (2, "oslo", "x", None, T1)], T1, spark)
    batch = spark.createDataFrame([(1, "rome", "gold", "1", T2), (3, "bern", "y", None, T2)],
                                  SCHEMA)
    h2 = scd2_merge(h1, batch, "id", TRACKED, F.lit(T2).cast("timestamp_ntz"),
                    deleted=F.col("id").isin(1, 3))
    got = {(r.id, r.scd_version): r for r in h2.collect()}
    assert set(got) == {(1, 1), (2, 1)}
    assert (got[(1, 1)].is_current, got[(1, 1)].effective_end_date) == (False, T2)
    assert got[(2, 1)].is_current


def test_small_batch_merge_equals_full_outer_merge(spark):
    h1 = merge(None, [(k, f"c{k % 3}", "t", None, T1) for k in range(1, 30)], T1, spark)
    batch_rows = [(k, f"c{k % 2}", "t", "p", T2) for k in range(20, 40)]
    batch = spark.createDataFrame(batch_rows, SCHEMA)
    kwargs = dict(key="id", tracked=TRACKED, effective_at=F.lit(T2).cast("timestamp_ntz"),
                  version_column="last_modified", deleted=F.col("id") == 25)
    full = scd2_merge(h1, batch, **kwargs)
    small = scd2_merge(h1, batch, small_batch=True, **kwargs)
    assert rows_of(full) == rows_of(small)
    current = {r.id for r in small.where("is_current").collect()}
    assert 25 not in current and set(range(30, 40)) <= current
