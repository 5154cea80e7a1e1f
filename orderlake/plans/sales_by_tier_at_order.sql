-- Expected result of the sales report by tier at order time, stated in DuckDB SQL over the source tables.
WITH history AS (
WITH daily AS (SELECT customer_id, array_to_string(list_transform(string_split(trim(first_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name, array_to_string(list_transform(string_split(trim(last_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
         lower(trim(email, ' ')) AS email, phone, address_line1, address_line2,
         array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city, upper(trim(country, ' ')) AS country, postal_code, date_of_birth,
         upper(trim(gender, ' ')) AS gender, array_to_string(list_transform(string_split(trim(loyalty_tier, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS loyalty_tier,
         created_at, last_modified, is_active,
         regexp_matches(lower(trim(email, ' ')), '^[^@\s]+@[^@\s]+\.[^@\s]+$') AS email_valid,
         CAST(floor(date_diff('day', date_of_birth, DATE '2026-01-01') / 365.25) AS INTEGER) AS age,
         sha256(CAST(customer_id AS VARCHAR) || '|' || coalesce(lower(trim(email, ' ')), '')) AS customer_sk
  FROM (SELECT * FROM crm_customers WHERE TRUE QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(last_modified AS DATE) ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address_line1 DESC NULLS LAST, address_line2 DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, postal_code DESC NULLS LAST, date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, loyalty_tier DESC NULLS LAST, created_at DESC NULLS LAST, is_active DESC NULLS LAST) = 1)),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR address_line1 IS DISTINCT FROM lag(address_line1) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR country IS DISTINCT FROM lag(country) OVER w OR email IS DISTINCT FROM lag(email) OVER w OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER w THEN 1 ELSE 0 END AS opens
  FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY last_modified)
), versioned AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY customer_id ORDER BY last_modified ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS scd_version
  FROM flagged
), collapsed AS (
  SELECT *, min(last_modified) OVER (PARTITION BY customer_id, scd_version) AS effective_start_date
  FROM versioned
  QUALIFY row_number() OVER (PARTITION BY customer_id, scd_version ORDER BY last_modified DESC) = 1
)
SELECT customer_id, first_name, last_name, email, phone, address_line1, address_line2, city, country, postal_code, date_of_birth, gender, loyalty_tier, created_at, last_modified, is_active, email_valid, age, customer_sk, effective_start_date,
       lead(effective_start_date) OVER (PARTITION BY customer_id ORDER BY scd_version) AS effective_end_date,
       lead(effective_start_date) OVER (PARTITION BY customer_id ORDER BY scd_version) IS NULL AS is_current,
       scd_version
FROM collapsed
), orders AS (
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
)
SELECT * FROM silver_orders
), tiers AS (
  SELECT o.*, h.loyalty_tier, n.customer_id IS NOT NULL AND h.loyalty_tier IS DISTINCT FROM n.loyalty_tier AS moved
  FROM orders o
  LEFT JOIN history h ON o.customer_id = h.customer_id AND (h.scd_version = 1 OR h.effective_start_date <= o.order_date)
                     AND (h.effective_end_date IS NULL OR o.order_date < h.effective_end_date)
  LEFT JOIN history n ON o.customer_id = n.customer_id AND n.is_current
  WHERE status IN ('Delivered', 'Shipped')
)
SELECT order_year, order_month, loyalty_tier, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(total_amount) AS revenue, count(*) FILTER (WHERE moved) AS moved_orders
FROM tiers GROUP BY ALL
