-- Expected result of the stream ingest feeds query, stated in DuckDB SQL over the source tables.
SELECT 'crm_customers' AS table_name, count(*) AS rows_landed, count(DISTINCT customer_id) AS distinct_keys FROM crm_customers
UNION ALL
SELECT 'catalog_products' AS table_name, count(*) AS rows_landed, count(DISTINCT product_id) AS distinct_keys FROM catalog_products
UNION ALL
SELECT 'store_sites' AS table_name, count(*) AS rows_landed, count(DISTINCT store_id) AS distinct_keys FROM store_sites
UNION ALL
SELECT 'order_headers' AS table_name, count(*) AS rows_landed, count(DISTINCT order_id) AS distinct_keys FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS rows_landed, count(DISTINCT line_id) AS distinct_keys FROM order_lines
