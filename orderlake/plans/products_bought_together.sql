-- Expected result of the products bought together query, stated in DuckDB SQL over the source tables.
WITH silver_order_lines AS (
  SELECT line_id, order_id, product_id, quantity, unit_price, discount_amt, line_total,
         CAST(quantity * unit_price - discount_amt AS DECIMAL(22,2)) AS line_total_calc, created_at, last_modified
  FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amt DESC NULLS LAST, line_total DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
  WHERE quantity > 0 AND unit_price > 0
), items AS (
  SELECT DISTINCT order_id, product_id FROM silver_order_lines WHERE order_id IN (SELECT order_id FROM order_headers)
), support AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT product_a, product_b, orders_together, orders_together / sa.n AS confidence_ab, orders_together / sb.n AS confidence_ba,
       orders_together * (SELECT count(DISTINCT order_id) FROM items) / (sa.n * sb.n) AS lift
FROM pairs JOIN support sa ON sa.product_id = product_a JOIN support sb ON sb.product_id = product_b
