-- Expected result of the dq latest summary query, stated in DuckDB SQL over the source tables.
WITH latest AS (SELECT * FROM quality_log WHERE run_at = (SELECT max(run_at) FROM quality_log)),
totals AS (SELECT count(*) AS total_checks, count(*) FILTER (WHERE status = 'PASS') AS passed FROM latest),
summary AS (
  SELECT l.status, count(*) AS checks, t.total_checks,
         coalesce(CASE WHEN (t.total_checks) = 0 THEN NULL ELSE ((200 * 10 * (t.passed) + (t.total_checks)) // (2 * (t.total_checks))) / 10.0 END, 0.0) AS pass_pct
  FROM latest l CROSS JOIN totals t GROUP BY l.status, t.total_checks, t.passed
)
SELECT * FROM summary
