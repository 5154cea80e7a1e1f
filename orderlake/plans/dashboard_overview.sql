-- Expected result of the dashboard overview query, stated in DuckDB SQL over the source tables.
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
), booked AS (SELECT * FROM silver_orders WHERE status IN ('Delivered', 'Shipped', 'Processing')),
monthly AS (
  SELECT order_year, order_month, count(*) AS total_orders, sum(total_amount) AS total_revenue,
         count(DISTINCT customer_id) AS unique_customers,
         CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
         sum(total_amount) AS rev_sum, count(total_amount) AS rev_n
  FROM booked GROUP BY order_year, order_month
), basket AS (
  SELECT order_year, order_month, avg(units) AS avg_basket_size, avg(lines) AS avg_basket_lines
  FROM (SELECT order_year, order_month, order_id, sum(quantity) AS units, count(*) AS lines
        FROM fact GROUP BY order_year, order_month, order_id)
  GROUP BY order_year, order_month
), spend AS (
  SELECT customer_id, count(*) AS n, sum(total_amount) AS s
  FROM silver_orders WHERE status IN ('Delivered', 'Shipped') GROUP BY customer_id
), value AS (
  SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE ((200 * 100 * (count(*) FILTER (WHERE n > 1)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS repeat_purchase_rate,
         coalesce(CAST(avg(s) AS DOUBLE), 0.0) AS avg_customer_ltv,
         coalesce(CAST(quantile_disc(s, 0.5) AS DOUBLE), 0.0) AS median_customer_ltv
  FROM spend
), kpis AS (
  SELECT m.order_year, m.order_month, m.total_orders, m.total_revenue, m.unique_customers, m.avg_order_value,
         b.avg_basket_size, b.avg_basket_lines, v.repeat_purchase_rate, v.avg_customer_ltv, v.median_customer_ltv,
         CAST(m.order_year AS VARCHAR) || '-' || lpad(CAST(m.order_month AS VARCHAR), 2, '0') AS year_month,
         m.rev_sum, m.rev_n
  FROM monthly m LEFT JOIN basket b USING (order_year, order_month) CROSS JOIN value v
), entries AS (SELECT DISTINCT * FROM run_log),
starts AS (SELECT * FROM entries WHERE status = 'RUNNING' QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
ends AS (SELECT * FROM entries WHERE status <> 'RUNNING' QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
ledger AS (
  SELECT coalesce(s.log_id, e.log_id) AS log_id,
         CASE WHEN s.log_id IS NOT NULL THEN s.run_id ELSE e.run_id END AS run_id,
         CASE WHEN s.log_id IS NOT NULL THEN s.pipeline_name ELSE e.pipeline_name END AS pipeline_name,
         CASE WHEN s.log_id IS NOT NULL THEN s.layer ELSE e.layer END AS layer,
         CASE WHEN s.log_id IS NOT NULL THEN s.source_table ELSE e.source_table END AS source_table,
         CASE WHEN s.log_id IS NOT NULL THEN s.target_table ELSE e.target_table END AS target_table,
         coalesce(e.status, 'RUNNING') AS status,
         CASE WHEN s.log_id IS NOT NULL THEN s.started_at ELSE e.started_at END AS started_at,
         e.completed_at, e.duration_seconds, e.rows_read, e.rows_written, e.rows_failed, e.error_message
  FROM starts s FULL OUTER JOIN ends e ON s.log_id = e.log_id
), latest AS (SELECT * FROM quality_log WHERE run_at = (SELECT max(run_at) FROM quality_log)),
totals AS (SELECT count(*) AS total_checks, count(*) FILTER (WHERE status = 'PASS') AS passed FROM latest),
summary AS (
  SELECT l.status, count(*) AS checks, t.total_checks,
         coalesce(CASE WHEN (t.total_checks) = 0 THEN NULL ELSE ((200 * 10 * (t.passed) + (t.total_checks)) // (2 * (t.total_checks))) / 10.0 END, 0.0) AS pass_pct
  FROM latest l CROSS JOIN totals t GROUP BY l.status, t.total_checks, t.passed
),
head AS (SELECT year_month, CAST(round(total_revenue, 2) AS DOUBLE) AS total_revenue, total_orders, unique_customers,
                CAST(round(CAST(rev_sum AS DECIMAL(38,2)) / rev_n, 2) AS DOUBLE) AS avg_order_value
         FROM kpis ORDER BY year_month DESC LIMIT 1),
runs AS (SELECT count(*) FILTER (WHERE started_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY) AS runs_7d,
                count(*) FILTER (WHERE started_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY AND status = 'FAILED') AS failed_runs_7d FROM ledger),
dq AS (SELECT max(pass_pct) AS dq_pass_pct FROM summary)
SELECT h.year_month, h.total_revenue, h.total_orders, h.unique_customers, h.avg_order_value, r.runs_7d, r.failed_runs_7d, d.dq_pass_pct
FROM runs r CROSS JOIN dq d LEFT JOIN head h ON TRUE
