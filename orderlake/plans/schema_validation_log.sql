-- Expected result of the schema validation log query, stated in DuckDB SQL over the source tables.
SELECT 'crm_customers' AS table_name, ['customer_id', 'email', 'last_modified'] AS expected_columns, actual AS actual_columns,
       list_filter(['customer_id', 'email', 'last_modified'], lambda c: NOT list_contains(actual, c)) AS missing_columns,
       list_filter(actual, lambda c: NOT list_contains(['customer_id', 'email', 'last_modified'], c)) AS extra_columns,
       CASE WHEN len(list_filter(['customer_id', 'email', 'last_modified'], lambda c: NOT list_contains(actual, c))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT list(column_name ORDER BY ordinal_position) AS actual FROM information_schema.columns WHERE table_name = 'crm_customers')
UNION ALL
SELECT 'catalog_products' AS table_name, ['product_id', 'product_code', 'unit_price'] AS expected_columns, actual AS actual_columns,
       list_filter(['product_id', 'product_code', 'unit_price'], lambda c: NOT list_contains(actual, c)) AS missing_columns,
       list_filter(actual, lambda c: NOT list_contains(['product_id', 'product_code', 'unit_price'], c)) AS extra_columns,
       CASE WHEN len(list_filter(['product_id', 'product_code', 'unit_price'], lambda c: NOT list_contains(actual, c))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT list(column_name ORDER BY ordinal_position) AS actual FROM information_schema.columns WHERE table_name = 'catalog_products')
UNION ALL
SELECT 'store_sites' AS table_name, ['store_id', 'store_code'] AS expected_columns, actual AS actual_columns,
       list_filter(['store_id', 'store_code'], lambda c: NOT list_contains(actual, c)) AS missing_columns,
       list_filter(actual, lambda c: NOT list_contains(['store_id', 'store_code'], c)) AS extra_columns,
       CASE WHEN len(list_filter(['store_id', 'store_code'], lambda c: NOT list_contains(actual, c))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT list(column_name ORDER BY ordinal_position) AS actual FROM information_schema.columns WHERE table_name = 'store_sites')
UNION ALL
SELECT 'order_headers' AS table_name, ['order_id', 'customer_id', 'order_date'] AS expected_columns, actual AS actual_columns,
       list_filter(['order_id', 'customer_id', 'order_date'], lambda c: NOT list_contains(actual, c)) AS missing_columns,
       list_filter(actual, lambda c: NOT list_contains(['order_id', 'customer_id', 'order_date'], c)) AS extra_columns,
       CASE WHEN len(list_filter(['order_id', 'customer_id', 'order_date'], lambda c: NOT list_contains(actual, c))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT list(column_name ORDER BY ordinal_position) AS actual FROM information_schema.columns WHERE table_name = 'order_headers')
UNION ALL
SELECT 'order_lines' AS table_name, ['line_id', 'order_id', 'product_id', 'quantity'] AS expected_columns, actual AS actual_columns,
       list_filter(['line_id', 'order_id', 'product_id', 'quantity'], lambda c: NOT list_contains(actual, c)) AS missing_columns,
       list_filter(actual, lambda c: NOT list_contains(['line_id', 'order_id', 'product_id', 'quantity'], c)) AS extra_columns,
       CASE WHEN len(list_filter(['line_id', 'order_id', 'product_id', 'quantity'], lambda c: NOT list_contains(actual, c))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT list(column_name ORDER BY ordinal_position) AS actual FROM information_schema.columns WHERE table_name = 'order_lines')
