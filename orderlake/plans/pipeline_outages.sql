-- Expected result of the pipeline outages query, stated in DuckDB SQL over the source tables.
WITH entries AS (SELECT DISTINCT * FROM run_log),
starts AS (SELECT * FROM entries WHERE status = 'RUNNING' QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
ends AS (SELECT * FROM entries WHERE status <> 'RUNNING' QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
ledger AS (
  SELECT coalesce(s.log_id, e.log_id) AS log_id,
         CASE WHEN s.log_id IS NOT NULL THEN s.run_id ELSE e.run_id END AS run_id,
         CASE WHEN s.log_id IS NOT NULL THEN s.pipeline_name ELSE e.pipeline_name END AS pipeline_name,
         CASE WHEN s.log_id IS NOT NULL THEN s.layer ELSE e.layer END AS layer,
         CASE WHEN s.log_id IS NOT NULL THEN s.source_table ELSE e.source_table END AS source_table,
         CASE WHEN s.log_id IS NOT NULL THEN s.target_table ELSE e.target_table END AS target_table,
         coalesce(e.status, 'RUNNING') AS status,
         CASE WHEN s.log_id IS NOT NULL THEN s.started_at ELSE e.started_at END AS started_at,
         e.completed_at, e.duration_seconds, e.rows_read, e.rows_written, e.rows_failed, e.error_message
  FROM starts s FULL OUTER JOIN ends e ON s.log_id = e.log_id
), runs AS (
  SELECT *, count(*) FILTER (WHERE status = 'SUCCESS') OVER (PARTITION BY pipeline_name, target_table ORDER BY started_at, log_id) AS stretch,
         lead(CASE WHEN status = 'SUCCESS' THEN log_id END IGNORE NULLS) OVER (PARTITION BY pipeline_name, target_table ORDER BY started_at, log_id) AS next_ok
  FROM ledger WHERE status IN ('SUCCESS', 'FAILED')
), outages AS (
  SELECT pipeline_name, target_table, stretch, arg_min(log_id, (started_at, log_id)) AS first_log_id,
         min(started_at) AS failed_from, count(*) AS failed_runs, any_value(next_ok) AS next_ok, list(DISTINCT run_id) AS run_ids
  FROM runs WHERE status = 'FAILED' GROUP BY ALL
), logged AS (
  SELECT o.first_log_id, count(*) AS errors, list_sort(list(DISTINCT e.error_type) FILTER (WHERE e.error_type IS NOT NULL)) AS error_types
  FROM (SELECT first_log_id, unnest(run_ids) AS run_id FROM outages) o JOIN error_entries e ON o.run_id = e.run_id GROUP BY 1
)
SELECT o.first_log_id, o.pipeline_name, o.target_table, o.failed_from, o.failed_runs, r.completed_at AS recovered_at,
       coalesce(l.errors, 0) AS errors, coalesce(l.error_types, []) AS error_types
FROM outages o LEFT JOIN logged l USING (first_log_id) LEFT JOIN ledger r ON r.log_id = o.next_ok
