"""Approximate and law-based queries checked by brute force over the same data."""

import math
from pathlib import Path

import pandas as pd

import orderlake.plans as plans_pkg
from orderlake.plans import customers, silver
from tests.oracle import duckdb_result

SQL_DIR = Path(plans_pkg.__file__).parent


def expected_rows(name, source_dir):
    cols, rows = duckdb_result((SQL_DIR / f"{name}.sql").read_text(), source_dir)
    return pd.DataFrame(rows, columns=cols)


def test_masking_laws(spark, sf001):
    masked = {r.customer_id: r for r in silver.mask_customer_pii(spark, sf001).collect()}
    clean = {r.customer_id: r for r in silver.customers_cleaned(spark, sf001).collect()}
    by_email = {}
    for cid, row in clean.items():
        m = masked[cid]
        assert m.customer_sk == row.customer_sk and m.email_valid == row.email_valid
        assert (m.email is None) == (row.email is None) and (m.phone is None) == (row.phone is None)
        if row.email is not None:
            by_email.setdefault(row.email, set()).add(m.email)
    assert all(len(v) == 1 for v in by_email.values())
    assert any(len([c for c in clean.values() if c.email == e]) > 1 for e in by_email)


def test_change_log_matches_a_brute_force_comparison_of_the_loads(spark, sf001):
    got = {r.customer_id: r for r in customers.customer_change_log(spark, sf001).collect()}
    history = expected_rows("silver_customers_scd2", sf001)
    tracked = ["address_line1", "city", "country", "email", "loyalty_tier"]
    first = history[history.effective_start_date == pd.Timestamp("2025-12-15")]
    second = history[(history.effective_start_date == pd.Timestamp("2026-01-01"))]
    changed = set(second.customer_id)
    assert set(got) == changed
    v1 = first.set_index("customer_id")
    for cid in changed:
        row = got[cid]
        if cid not in v1.index:
            assert row.change_type == "NEW" and row.changed_columns == tracked
        else:
            old = v1.loc[cid]
            new = second.set_index("customer_id").loc[cid]
            diff = [c for c in tracked
                    if not ((pd.isna(old[c]) and pd.isna(new[c])) or old[c] == new[c])]
            assert row.change_type == "SCD2" and row.changed_columns == diff
