-- Expected result of the month-end restatements query, stated in DuckDB SQL over the source tables.
WITH months AS (SELECT DISTINCT date_trunc('month', order_date) AS month FROM order_headers),
reported AS (
  SELECT m.month, o.* FROM months m JOIN order_headers o ON o.landed_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, order_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, order_number DESC NULLS LAST, customer_id DESC NULLS LAST, store_id DESC NULLS LAST, order_date DESC NULLS LAST, required_date DESC NULLS LAST, shipped_date DESC NULLS LAST, status DESC NULLS LAST, shipping_cost DESC NULLS LAST, discount_pct DESC NULLS LAST, tax_amount DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, notes DESC NULLS LAST, created_at DESC NULLS LAST) = 1
), latest AS (
  SELECT date_trunc('month', order_date) AS month, * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, order_number DESC NULLS LAST, customer_id DESC NULLS LAST, store_id DESC NULLS LAST, order_date DESC NULLS LAST, required_date DESC NULLS LAST, shipped_date DESC NULLS LAST, status DESC NULLS LAST, shipping_cost DESC NULLS LAST, discount_pct DESC NULLS LAST, tax_amount DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, notes DESC NULLS LAST, created_at DESC NULLS LAST) = 1
), states AS (
  SELECT month, order_id, total_amount, status, true AS was, false AS is_now FROM reported WHERE date_trunc('month', order_date) = month
  UNION ALL SELECT month, order_id, total_amount, status, false, true FROM latest
), orders AS (
  SELECT month, order_id, bool_or(was) AS reported, bool_or(is_now) AS now,
         sum(total_amount) FILTER (WHERE was) AS revenue_reported, sum(total_amount) FILTER (WHERE is_now) AS revenue_now
  FROM states WHERE lower(trim(status, ' ')) IN ('delivered', 'shipped', 'processing') GROUP BY 1, 2
)
SELECT CAST(year(month) AS INTEGER) AS order_year, CAST(month(month) AS INTEGER) AS order_month,
       count(*) FILTER (WHERE reported) AS orders_reported, count(*) FILTER (WHERE now) AS orders_now,
       coalesce(sum(revenue_reported), 0) AS revenue_reported, coalesce(sum(revenue_now), 0) AS revenue_now,
       count(*) FILTER (WHERE now AND NOT reported) AS orders_added, count(*) FILTER (WHERE reported AND NOT now) AS orders_removed
FROM orders GROUP BY month
