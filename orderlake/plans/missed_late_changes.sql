-- Expected result of the missed late changes query, stated in DuckDB SQL over the source tables.
WITH rows AS (
  SELECT 'crm_customers' AS table_name, customer_id AS key_id, last_modified, landed_at FROM crm_customers
  UNION ALL SELECT 'catalog_products', product_id, last_modified, landed_at FROM catalog_products
  UNION ALL SELECT 'order_headers', order_id, last_modified, landed_at FROM order_headers
  UNION ALL SELECT 'order_lines', line_id, last_modified, landed_at FROM order_lines
)
SELECT table_name, key_id, last_modified, landed_at,
       CAST(floor(date_diff('microsecond', last_modified, landed_at) / 1000000.0) AS BIGINT) AS lag_seconds
FROM rows r
WHERE r.last_modified IS NOT NULL AND EXISTS (
  SELECT 1 FROM load_marks m WHERE m.table_name = r.table_name AND m.last_watermark >= r.last_modified
    AND m.last_run_at IS NOT NULL AND m.last_run_at < r.landed_at)
