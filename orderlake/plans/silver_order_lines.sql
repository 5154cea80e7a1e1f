-- Expected result of the silver order lines query, stated in DuckDB SQL over the source tables.
WITH silver_order_lines AS (
  SELECT line_id, order_id, product_id, quantity, unit_price, discount_amt, line_total,
         CAST(quantity * unit_price - discount_amt AS DECIMAL(22,2)) AS line_total_calc, created_at, last_modified
  FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amt DESC NULLS LAST, line_total DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
  WHERE quantity > 0 AND unit_price > 0
)
SELECT * FROM silver_order_lines
