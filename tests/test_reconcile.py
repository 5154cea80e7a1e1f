"""Reconciliation operators against brute force on small built rows."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from orderlake.operators import reconcile

MARKS = ("table_name string, last_watermark timestamp_ntz, last_run_at timestamp_ntz, "
         "rows_extracted bigint, status string, updated_at timestamp_ntz")
ROWS = "table_name string, key_id bigint, last_modified timestamp_ntz, landed_at timestamp_ntz"


def brute_missed(rows, marks):
    out = []
    for t, k, lm, landed in rows:
        if lm is None or landed is None:
            continue
        if any(mt == t and wm is not None and run is not None and wm >= lm and run < landed
               for mt, wm, run, *_ in marks):
            out.append((t, k, lm, landed, int((landed - lm).total_seconds() // 1)))
    return sorted(out, key=repr)


def test_missed_changes_match_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2025, 12, 1)
    marks = []
    for t in ("a", "b"):
        for i in range(6):
            run = base + timedelta(days=3 * i, hours=rnd.randint(0, 20))
            marks.append((t, run - timedelta(hours=rnd.randint(0, 90)), run, 1, "SUCCESS", run))
        # a tie on run time, a load that never ran, and a boundary row landing exactly at a run
        marks.append((t, base + timedelta(days=10), marks[-1][2], 1, "SUCCESS", base))
        marks.append((t, base + timedelta(days=40), None, None, None, base))
    rows = []
    for t in ("a", "b", "c"):
        for k in range(300):
            lm = base + timedelta(hours=rnd.randint(-48, 24 * 20))
            landed = lm + timedelta(hours=rnd.randint(0, 24 * 6))
            rows.append((t, k, lm, landed))
    rows.append(("a", 999, base, marks[2][2]))
    rows.append(("a", 998, None, base))
    rows.append(("a", 997, base, None))
    rows += rows[:5]
    got = reconcile.missed_late_changes(spark.createDataFrame(rows, ROWS),
                                        spark.createDataFrame(marks, MARKS))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_missed(rows, marks)
    taken = reconcile.ahead_of_marks(spark.createDataFrame(rows, ROWS), spark.createDataFrame(marks, MARKS))
    missed = [row[:4] for row in brute_missed(rows, marks)]
    assert sorted([*map(tuple, taken.collect()), *missed], key=repr) == sorted(rows, key=repr)


def test_order_totals_and_missing_references(spark):
    orders = spark.createDataFrame(
        [(1, "A", Decimal("100.00")), (2, "B", Decimal("150.00")), (3, "C", None),
         (4, "D", Decimal("10.00"))], "order_id bigint, order_number string, total_amount decimal(12,2)")
    lines = spark.createDataFrame(
        [(1, Decimal("100.00")), (2, Decimal("100.00")), (2, Decimal("50.00")),
         (3, Decimal("5.00")), (4, Decimal("8.99")), (4, None), (5, Decimal("1.00"))],
        "order_id bigint, line_total_calc decimal(22,2)")
    out = {r.order_id: r for r in reconcile.order_total_reconciliation(orders, lines).collect()}
    assert set(out) == {4}
    assert out[4].difference == Decimal("1.01")
    missing = reconcile.missing_references(lines.withColumn("line_id", lines.order_id * 10),
                                           "line_id", "order_id", orders, "order_id", "x")
    assert [(r.child_id, r.missing_id) for r in missing.collect()] == [(50, 5)]


def test_lacking_copies_are_counted(spark):
    schema = "id int, name string"
    wanted = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a"), (3, ""), (3, None)], schema)
    present = spark.createDataFrame([(1, None), (2, "a"), (2, "a"), (3, None), (9, "z")], schema)
    found = reconcile.lacking_copies(wanted, present)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, None), (1, None), (3, "")]


def test_table_changes_compare_nulls_safely(spark):
    schema = "id int, name string, n int"
    before = spark.createDataFrame([(1, None, 1), (2, "a", None), (3, "b", 3), (4, "c", 4)], schema)
    after = spark.createDataFrame([(1, None, 1), (2, "a", 2), (3, None, 3), (5, None, None)], schema)
    found = {r.id: r.effect for r in reconcile.table_changes(before, after, "id").collect()}
    assert found == {2: "changed", 3: "changed", 4: "removed", 5: "added"}
