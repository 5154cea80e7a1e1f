-- Expected result of the orphan references query, stated in DuckDB SQL over the source tables.
WITH orders_clean AS (
  SELECT order_id, upper(trim(order_number, ' ')) AS order_number, customer_id, store_id, order_date,
         required_date, shipped_date, array_to_string(list_transform(string_split(trim(status, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS status,
         CASE WHEN shipping_cost < 0 THEN CAST(0 AS DECIMAL(8,2)) ELSE shipping_cost END AS shipping_cost,
         CASE WHEN discount_pct < 0 OR discount_pct > 100 THEN CAST(0 AS DECIMAL(5,2)) ELSE discount_pct END AS discount_pct,
         tax_amount, total_amount, array_to_string(list_transform(string_split(trim(payment_method, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS payment_method, notes, created_at, last_modified,
         CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
  FROM (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, order_number DESC NULLS LAST, customer_id DESC NULLS LAST, store_id DESC NULLS LAST, order_date DESC NULLS LAST, required_date DESC NULLS LAST, shipped_date DESC NULLS LAST, status DESC NULLS LAST, shipping_cost DESC NULLS LAST, discount_pct DESC NULLS LAST, tax_amount DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, notes DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
), silver_orders AS (
  SELECT *, (total_amount = 0 AND status <> 'Cancelled') AS is_suspicious FROM orders_clean
), silver_order_lines AS (
  SELECT line_id, order_id, product_id, quantity, unit_price, discount_amt, line_total,
         CAST(quantity * unit_price - discount_amt AS DECIMAL(22,2)) AS line_total_calc, created_at, last_modified
  FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amt DESC NULLS LAST, line_total DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
  WHERE quantity > 0 AND unit_price > 0
)
SELECT 'order_headers.customer_id' AS relation, order_id AS child_id, customer_id AS missing_id FROM silver_orders
WHERE customer_id NOT IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_headers.store_id', order_id, store_id FROM silver_orders
WHERE store_id NOT IN (SELECT store_id FROM store_sites WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'order_lines.order_id', line_id, order_id FROM silver_order_lines
WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_lines.product_id', line_id, product_id FROM silver_order_lines
WHERE product_id NOT IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)
