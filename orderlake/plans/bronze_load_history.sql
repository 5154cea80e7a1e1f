-- Expected result of the bronze load history query, stated in DuckDB SQL over the source tables.
WITH landed AS (
  SELECT 'crm_customers' AS table_name, customer_id AS key_id, landed_at FROM crm_customers
  UNION ALL SELECT 'catalog_products', product_id, landed_at FROM catalog_products
  UNION ALL SELECT 'store_sites', store_id, landed_at FROM store_sites
  UNION ALL SELECT 'order_headers', order_id, landed_at FROM order_headers
  UNION ALL SELECT 'order_lines', line_id, landed_at FROM order_lines
)
SELECT table_name, CAST(landed_at AS DATE) AS load_date, count(*) AS rows_landed, count(DISTINCT key_id) AS distinct_keys,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed GROUP BY table_name, CAST(landed_at AS DATE)
