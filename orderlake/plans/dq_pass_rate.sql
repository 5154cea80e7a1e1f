-- Expected result of the dq pass rate query, stated in DuckDB SQL over the source tables.
WITH w AS (
  SELECT count(*) FILTER (WHERE run_at > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 24 HOUR AND run_at <= TIMESTAMP '2026-01-01 00:00:00') AS checks,
         count(*) FILTER (WHERE run_at > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 24 HOUR AND run_at <= TIMESTAMP '2026-01-01 00:00:00' AND status = 'PASS') AS ok
  FROM quality_log)
SELECT checks, CASE WHEN (checks) = 0 THEN NULL ELSE ((200 * 10 * (ok) + (checks)) // (2 * (checks))) / 10.0 END AS pass_pct FROM w
