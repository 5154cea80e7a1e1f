-- Expected result of the cohort matrix query, stated in DuckDB SQL over the source tables.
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
), booked AS (SELECT * FROM silver_orders WHERE status IN ('Delivered', 'Shipped', 'Processing')),
firsts AS (SELECT customer_id, min(order_date) AS first_order_date FROM booked GROUP BY customer_id),
cells AS (
  SELECT CAST(year(f.first_order_date) AS INTEGER) AS cohort_year, CAST(month(f.first_order_date) AS INTEGER) AS cohort_month,
         CAST(12 * (b.order_year - year(f.first_order_date)) + (b.order_month - month(f.first_order_date)) AS INTEGER) AS order_period_months,
         count(DISTINCT b.customer_id) AS active_customers
  FROM booked b JOIN firsts f USING (customer_id)
  GROUP BY 1, 2, 3
), cohort AS (
  SELECT c.*, strftime(make_date(cohort_year, cohort_month, 1), '%Y-%m') AS cohort_label,
         max(CASE WHEN order_period_months = 0 THEN active_customers END) OVER (PARTITION BY cohort_year, cohort_month) AS cohort_size
  FROM cells c
),
rates AS (
  SELECT cohort_label, order_period_months AS k,
         CASE WHEN (cohort_size) = 0 THEN NULL ELSE ((200 * 100 * (active_customers) + (cohort_size)) // (2 * (cohort_size))) / 100.0 END AS r
  FROM cohort
), grid AS (
  SELECT l.cohort_label, g.k, c.r
  FROM (SELECT DISTINCT cohort_label FROM rates) l
  CROSS JOIN (SELECT unnest(generate_series(0, (SELECT greatest(35, max(k)) FROM rates))) AS k) g
  LEFT JOIN rates c ON c.cohort_label = l.cohort_label AND c.k = g.k
)
SELECT cohort_label, COLUMNS('^0*([0-9]+)$')::DOUBLE AS 'M\1'
FROM (PIVOT grid ON lpad(CAST(k AS VARCHAR), 3, '0') USING first(r) GROUP BY cohort_label)
