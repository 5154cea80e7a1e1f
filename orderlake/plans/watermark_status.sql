-- Expected result of the watermark status query, stated in DuckDB SQL over the source tables.
SELECT table_name, last_watermark, last_run_at, rows_extracted, status, updated_at
FROM (SELECT * FROM load_marks QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY updated_at DESC NULLS LAST, last_watermark DESC NULLS LAST, last_run_at DESC NULLS LAST, rows_extracted DESC NULLS LAST, status DESC NULLS LAST) = 1)
