-- Expected result of the dq recent results query, stated in DuckDB SQL over the source tables.
SELECT log_id, run_at, rule_id, target_table, target_column, rule_type, status, severity,
       CAST(round(pass_rate_pct, 2) AS DOUBLE) AS pass_rate_pct, total_records, failed_records
FROM quality_log ORDER BY run_at DESC, log_id DESC LIMIT 100
