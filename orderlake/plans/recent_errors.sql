-- Expected result of the recent errors query, stated in DuckDB SQL over the source tables.
SELECT error_id, occurred_at, run_id, pipeline_name, error_type, severity,
       substring(error_message, 1, 100) AS message_head, is_resolved
FROM error_entries ORDER BY occurred_at DESC NULLS LAST, error_id DESC LIMIT 50
