-- Expected result of the price change effects query, stated in DuckDB SQL over the source tables.
WITH customers AS (
  SELECT customer_id, array_to_string(list_transform(string_split(trim(first_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name, array_to_string(list_transform(string_split(trim(last_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
         lower(trim(email, ' ')) AS email, phone, address_line1, address_line2,
         array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city, upper(trim(country, ' ')) AS country, postal_code, date_of_birth,
         upper(trim(gender, ' ')) AS gender, array_to_string(list_transform(string_split(trim(loyalty_tier, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS loyalty_tier,
         created_at, last_modified, is_active
  FROM (SELECT * FROM crm_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address_line1 DESC NULLS LAST, address_line2 DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, postal_code DESC NULLS LAST, date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, loyalty_tier DESC NULLS LAST, created_at DESC NULLS LAST, is_active DESC NULLS LAST) = 1)
), customers_cleaned AS (
  SELECT *, regexp_matches(email, '^[^@\s]+@[^@\s]+\.[^@\s]+$') AS email_valid,
         CAST(floor(date_diff('day', date_of_birth, DATE '2026-01-01') / 365.25) AS INTEGER) AS age,
         sha256(CAST(customer_id AS VARCHAR) || '|' || coalesce(email, '')) AS customer_sk
  FROM customers
), silver_products AS (
  SELECT product_id, upper(trim(product_code, ' ')) AS product_code, trim(product_name, ' ') AS product_name,
         array_to_string(list_transform(string_split(trim(category, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category, array_to_string(list_transform(string_split(trim(subcategory, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS subcategory, trim(brand, ' ') AS brand,
         unit_price, cost_price, CASE WHEN cost_price > 0 THEN sign((CAST(unit_price * 100 AS BIGINT) - CAST(cost_price * 100 AS BIGINT)) * 10000) * ((abs((CAST(unit_price * 100 AS BIGINT) - CAST(cost_price * 100 AS BIGINT)) * 10000) * 2 + CAST(unit_price * 100 AS BIGINT)) // (2 * CAST(unit_price * 100 AS BIGINT))) / 100.0 END AS margin_pct, weight_kg, is_active, created_at, last_modified
  FROM (SELECT * FROM catalog_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, product_code DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, subcategory DESC NULLS LAST, brand DESC NULLS LAST, unit_price DESC NULLS LAST, cost_price DESC NULLS LAST, weight_kg DESC NULLS LAST, is_active DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
  WHERE unit_price > 0
), orders_clean AS (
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
), fact AS (
  SELECT l.line_id, l.order_id, o.order_number, o.customer_id,
         coalesce(c.customer_sk, sha256(CAST(o.customer_id AS VARCHAR))) AS customer_sk,
         o.store_id, l.product_id, CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
         o.order_date, o.order_year, o.order_month, o.status, o.payment_method, l.quantity, l.unit_price,
         l.discount_amt, l.line_total_calc AS line_amount, o.shipping_cost, l.line_total_calc AS revenue,
         l.line_total_calc - l.quantity * coalesce(p.cost_price, 0) AS gross_profit
  FROM silver_order_lines l
  JOIN silver_orders o ON l.order_id = o.order_id
  LEFT JOIN customers_cleaned c ON o.customer_id = c.customer_id
  LEFT JOIN silver_products p ON l.product_id = p.product_id
), history AS (
  SELECT product_id, last_modified, unit_price
  FROM catalog_products WHERE unit_price > 0
  QUALIFY row_number() OVER (PARTITION BY product_id, last_modified ORDER BY landed_at DESC NULLS LAST, unit_price DESC NULLS LAST) = 1
), changes AS (
  SELECT product_id, last_modified AS changed_at, lag(unit_price) OVER (PARTITION BY product_id ORDER BY last_modified) AS old_price,
         unit_price AS new_price
  FROM history QUALIFY old_price <> new_price
), sales AS (SELECT product_id, order_date, quantity, revenue, gross_profit FROM fact WHERE status IN ('Delivered', 'Shipped'))
SELECT c.product_id, c.changed_at, any_value(c.old_price) AS old_price, any_value(c.new_price) AS new_price,
       coalesce(sum(s.quantity) FILTER (WHERE s.order_date < c.changed_at), 0) AS units_before,
       coalesce(sum(s.quantity) FILTER (WHERE s.order_date >= c.changed_at), 0) AS units_after,
       coalesce(sum(s.revenue) FILTER (WHERE s.order_date < c.changed_at), 0) AS revenue_before,
       coalesce(sum(s.revenue) FILTER (WHERE s.order_date >= c.changed_at), 0) AS revenue_after,
       coalesce(sum(s.gross_profit) FILTER (WHERE s.order_date < c.changed_at), 0) AS gross_profit_before,
       coalesce(sum(s.gross_profit) FILTER (WHERE s.order_date >= c.changed_at), 0) AS gross_profit_after,
       CAST(greatest(0, least(90, date_sub('day', c.changed_at, TIMESTAMP '2026-01-01'))) AS INTEGER) AS days_after
FROM changes c LEFT JOIN sales s ON s.product_id = c.product_id AND s.order_date >= c.changed_at - INTERVAL 90 DAY
     AND s.order_date < c.changed_at + INTERVAL 90 DAY
GROUP BY c.product_id, c.changed_at
