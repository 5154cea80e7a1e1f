-- Expected result of the customer feature history query, stated in DuckDB SQL over the source tables.
WITH snapshots AS (SELECT unnest(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS snapshot),
orders AS (
  SELECT s.snapshot, o.*, lower(trim(o.status, ' ')) IN ('delivered', 'shipped', 'processing') AS booked,
         lower(trim(o.status, ' ')) = 'returned' AS returned
  FROM snapshots s JOIN order_headers o ON o.landed_at < s.snapshot
  QUALIFY row_number() OVER (PARTITION BY s.snapshot, order_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, order_number DESC NULLS LAST, customer_id DESC NULLS LAST, store_id DESC NULLS LAST, order_date DESC NULLS LAST, required_date DESC NULLS LAST, shipped_date DESC NULLS LAST, status DESC NULLS LAST, shipping_cost DESC NULLS LAST, discount_pct DESC NULLS LAST, tax_amount DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, notes DESC NULLS LAST, created_at DESC NULLS LAST) = 1
), customers AS (
  SELECT s.snapshot, c.customer_id, array_to_string(list_transform(string_split(trim(c.loyalty_tier, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS loyalty_tier
  FROM snapshots s JOIN crm_customers c ON c.landed_at < s.snapshot
  QUALIFY row_number() OVER (PARTITION BY s.snapshot, customer_id ORDER BY c.last_modified DESC NULLS LAST, c.landed_at DESC NULLS LAST, c.first_name DESC NULLS LAST, c.last_name DESC NULLS LAST, c.email DESC NULLS LAST, c.phone DESC NULLS LAST, c.address_line1 DESC NULLS LAST, c.address_line2 DESC NULLS LAST, c.city DESC NULLS LAST, c.country DESC NULLS LAST, c.postal_code DESC NULLS LAST, c.date_of_birth DESC NULLS LAST, c.gender DESC NULLS LAST, c.loyalty_tier DESC NULLS LAST, c.created_at DESC NULLS LAST, c.is_active DESC NULLS LAST) = 1
), found AS (
  SELECT snapshot, customer_id, max(order_date) FILTER (WHERE booked) AS last_date, count(*) FILTER (WHERE booked) AS orders_total,
         coalesce(sum(total_amount) FILTER (WHERE booked), 0) AS spend_total,
         count(*) FILTER (WHERE booked AND order_date >= snapshot - INTERVAL 90 DAY) AS orders_90d,
         coalesce(sum(total_amount) FILTER (WHERE booked AND order_date >= snapshot - INTERVAL 90 DAY), 0) AS spend_90d,
         count(*) FILTER (WHERE returned) AS returned_orders
  FROM orders WHERE order_date < snapshot GROUP BY 1, 2 HAVING count(*) FILTER (WHERE booked) > 0
)
SELECT CAST(f.snapshot AS DATE) AS snapshot_date, f.customer_id,
       CAST(date_diff('day', CAST(f.last_date AS DATE), CAST(f.snapshot AS DATE)) AS INTEGER) AS recency_days,
       orders_total, spend_total, orders_90d, spend_90d, returned_orders, c.loyalty_tier
FROM found f LEFT JOIN customers c ON c.snapshot = f.snapshot AND c.customer_id = f.customer_id
