-- Expected result of the dq gate report query, stated in DuckDB SQL over the source tables.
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
), silver_stores AS (
  SELECT store_id, upper(trim(store_code, ' ')) AS store_code, trim(store_name, ' ') AS store_name, store_type,
         array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city, region, upper(trim(country, ' ')) AS country, manager_name, open_date,
         is_active, created_at
  FROM (SELECT * FROM store_sites QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY landed_at DESC NULLS LAST, store_code DESC NULLS LAST, store_name DESC NULLS LAST, store_type DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST, country DESC NULLS LAST, manager_name DESC NULLS LAST, open_date DESC NULLS LAST, is_active DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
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
),
long AS (SELECT 'silver_customers' AS t, name AS c, value AS v FROM (SELECT COLUMNS(*)::VARCHAR FROM customers_cleaned) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT 'silver_products' AS t, name AS c, value AS v FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_products) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT 'silver_stores' AS t, name AS c, value AS v FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_stores) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT 'silver_sales_orders' AS t, name AS c, value AS v FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_orders) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT 'silver_order_lines' AS t, name AS c, value AS v FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_order_lines) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))),
sizes AS (SELECT 'silver_customers' AS t, count(*) AS n FROM customers_cleaned
  UNION ALL SELECT 'silver_products' AS t, count(*) AS n FROM silver_products
  UNION ALL SELECT 'silver_stores' AS t, count(*) AS n FROM silver_stores
  UNION ALL SELECT 'silver_sales_orders' AS t, count(*) AS n FROM silver_orders
  UNION ALL SELECT 'silver_order_lines' AS t, count(*) AS n FROM silver_order_lines),
cols AS (SELECT 'silver_customers' AS t, column_name AS c FROM (DESCRIBE SELECT * FROM customers_cleaned)
  UNION ALL SELECT 'silver_products' AS t, column_name AS c FROM (DESCRIBE SELECT * FROM silver_products)
  UNION ALL SELECT 'silver_stores' AS t, column_name AS c FROM (DESCRIBE SELECT * FROM silver_stores)
  UNION ALL SELECT 'silver_sales_orders' AS t, column_name AS c FROM (DESCRIBE SELECT * FROM silver_orders)
  UNION ALL SELECT 'silver_order_lines' AS t, column_name AS c FROM (DESCRIBE SELECT * FROM silver_order_lines)),
rules AS (
  SELECT *, rule_params IS NULL OR coalesce(CASE WHEN json_valid(rule_params) THEN json_type(rule_params) END = 'OBJECT', FALSE) AS ok
  FROM quality_rules WHERE is_active
), parsed AS (
  SELECT *, TRY_CAST(json_extract(p, '$.min') AS DOUBLE) AS pmin, TRY_CAST(json_extract(p, '$.max') AS DOUBLE) AS pmax,
         coalesce(json_extract_string(p, '$.pattern'), '.*') AS pattern,
         coalesce(TRY_CAST(json_extract(p, '$.min_rows') AS BIGINT), 1) AS min_rows,
         coalesce(TRY_CAST(json_extract(p, '$.max_age_days') AS BIGINT), 1) AS max_age
  FROM (SELECT *, CASE WHEN ok THEN rule_params END AS p FROM rules)
), runnable AS (
  SELECT r.*, s.n FROM parsed r JOIN sizes s ON s.t = r.target_table
  WHERE r.ok AND r.rule_type IN ('not_null', 'completeness', 'unique', 'range', 'regex', 'row_count', 'freshness')
    AND (r.rule_type = 'row_count' OR EXISTS (SELECT 1 FROM cols WHERE cols.t = r.target_table AND cols.c = r.target_column))
), counted AS (
  SELECT r.rule_id,
    CASE WHEN r.rule_type IN ('not_null', 'completeness', 'unique', 'row_count', 'freshness') THEN r.n
         ELSE (SELECT count(l.v) FROM long l WHERE l.t = r.target_table AND l.c = r.target_column) END AS total,
    CASE r.rule_type
      WHEN 'not_null' THEN (SELECT count(l.v) FROM long l WHERE l.t = r.target_table AND l.c = r.target_column)
      WHEN 'completeness' THEN (SELECT count(l.v) FROM long l WHERE l.t = r.target_table AND l.c = r.target_column)
      WHEN 'unique' THEN (SELECT count(DISTINCT l.v) + max(CASE WHEN l.v IS NULL THEN 1 ELSE 0 END) FROM long l WHERE l.t = r.target_table AND l.c = r.target_column)
      WHEN 'range' THEN (SELECT count(*) FROM long l WHERE l.t = r.target_table AND l.c = r.target_column AND l.v IS NOT NULL
                           AND (r.pmin IS NULL OR TRY_CAST(l.v AS DOUBLE) >= r.pmin) AND (r.pmax IS NULL OR TRY_CAST(l.v AS DOUBLE) <= r.pmax))
      WHEN 'regex' THEN (SELECT count(*) FROM long l WHERE l.t = r.target_table AND l.c = r.target_column AND l.v IS NOT NULL
                           AND regexp_matches(l.v, r.pattern))
      WHEN 'row_count' THEN CASE WHEN r.n >= r.min_rows THEN r.n ELSE 0 END
      WHEN 'freshness' THEN CASE WHEN date_diff('day', (SELECT CAST(max(TRY_CAST(l.v AS TIMESTAMP)) AS DATE) FROM long l WHERE l.t = r.target_table AND l.c = r.target_column), DATE '2026-01-01') <= r.max_age THEN r.n ELSE 0 END
    END AS passed
  FROM runnable r
), verdicts AS (
  SELECT q.rule_id, q.rule_name, q.target_table, q.target_column, q.rule_type, c.total AS total_records,
         c.passed AS passed_records, c.total - c.passed AS failed_records,
         CASE WHEN c.total IS NULL THEN NULL WHEN c.total = 0 THEN 0.0
              ELSE ((2000000 * c.passed + c.total) // (2 * c.total)) / 10000.0 END AS pass_rate_pct,
         q.threshold_pct, q.severity
  FROM quality_rules q LEFT JOIN counted c ON c.rule_id = q.rule_id
  WHERE q.is_active
),
results AS (
  SELECT *, CASE WHEN total_records IS NULL THEN 'ERROR' WHEN pass_rate_pct >= threshold_pct THEN 'PASS'
                 WHEN severity = 'CRITICAL' THEN 'FAIL' ELSE 'WARNING' END AS status
  FROM verdicts
)
SELECT count(*) AS checks, count(*) FILTER (WHERE status = 'PASS') AS passed,
       count(*) FILTER (WHERE status = 'WARNING') AS warnings,
       count(*) FILTER (WHERE status = 'FAIL') AS failed,
       count(*) FILTER (WHERE status = 'ERROR') AS errors,
       list_sort(coalesce(list(rule_name) FILTER (WHERE status = 'FAIL'), []::VARCHAR[])) AS critical_failures,
       CASE WHEN count(*) FILTER (WHERE status = 'FAIL') > 0 THEN 'BLOCK' ELSE 'OPEN' END AS gate
FROM results
