-- Expected result of the acquisition cohorts query, stated in DuckDB SQL over the source tables.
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
),
booked AS (SELECT * FROM silver_orders WHERE status IN ('Delivered', 'Shipped', 'Processing'))
SELECT customer_id, min(order_date) AS first_order_date, CAST(year(min(order_date)) AS INTEGER) AS cohort_year,
       CAST(month(min(order_date)) AS INTEGER) AS cohort_month, strftime(min(order_date), '%Y-%m') AS cohort_label,
       count(*) AS booked_orders
FROM booked GROUP BY customer_id
