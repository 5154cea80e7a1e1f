-- Expected result of the row metric series query, stated in DuckDB SQL over the source tables.
SELECT metric_id, recorded_at, pipeline_name, metric_name, metric_value, metric_unit
FROM metric_points WHERE contains(metric_name, 'rows') AND recorded_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
