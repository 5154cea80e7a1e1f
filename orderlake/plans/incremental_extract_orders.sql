-- Expected result of the incremental extract orders query, stated in DuckDB SQL over the source tables.
SELECT * FROM order_headers WHERE last_modified > (SELECT coalesce((SELECT last_watermark FROM load_marks WHERE table_name = 'order_headers'
          ORDER BY updated_at DESC NULLS LAST, last_watermark DESC LIMIT 1), TIMESTAMP '1900-01-01 00:00:00'))
