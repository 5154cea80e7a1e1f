-- Expected result of the recent executions query, stated in DuckDB SQL over the source tables.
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
)
SELECT log_id, run_id, pipeline_name, status, started_at, completed_at, CAST(round(duration_seconds, 1) AS DOUBLE) AS duration_seconds,
       rows_written
FROM ledger ORDER BY started_at DESC, log_id DESC LIMIT 50
