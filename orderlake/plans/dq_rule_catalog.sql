-- Expected result of the dq rule catalog query, stated in DuckDB SQL over the source tables.
SELECT rule_id, rule_name, target_table, target_column, rule_type, rule_params, threshold_pct, severity, is_active
FROM quality_rules
