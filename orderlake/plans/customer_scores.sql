-- Expected result of the customer scores query, stated in DuckDB SQL over the source tables.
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
), rfm AS (
  SELECT customer_id, CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2026-01-01') AS INTEGER) AS recency_days,
         count(*) AS frequency, sum(total_amount) AS monetary
  FROM silver_orders WHERE status IN ('Delivered', 'Shipped') GROUP BY customer_id
), scored AS (
  SELECT *,
    CASE WHEN recency_days <= 30 THEN 4 WHEN recency_days <= 60 THEN 3 WHEN recency_days <= 90 THEN 2 ELSE 1 END AS r_score,
    CASE WHEN frequency >= 5 THEN 4 WHEN frequency >= 3 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END AS f_score,
    CASE WHEN monetary >= 2000 THEN 4 WHEN monetary >= 1000 THEN 3 WHEN monetary >= 300 THEN 2 ELSE 1 END AS m_score
  FROM rfm
), segments AS (
  SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
         r_score * 100 + f_score * 10 + m_score AS rfm_score,
         CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Champions'
              WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal Customers'
              WHEN r_score >= 3 AND f_score = 1 THEN 'Promising'
              WHEN r_score = 2 AND f_score >= 2 THEN 'At Risk'
              ELSE 'Need Attention' END AS segment
  FROM scored
)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary, r_score, f_score, m_score,
       rfm_score, segment FROM segments
