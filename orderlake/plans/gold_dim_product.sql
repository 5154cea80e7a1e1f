-- Expected result of the gold dim product query, stated in DuckDB SQL over the source tables.
WITH silver_products AS (
  SELECT product_id, upper(trim(product_code, ' ')) AS product_code, trim(product_name, ' ') AS product_name,
         array_to_string(list_transform(string_split(trim(category, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category, array_to_string(list_transform(string_split(trim(subcategory, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS subcategory, trim(brand, ' ') AS brand,
         unit_price, cost_price, CASE WHEN cost_price > 0 THEN sign((CAST(unit_price * 100 AS BIGINT) - CAST(cost_price * 100 AS BIGINT)) * 10000) * ((abs((CAST(unit_price * 100 AS BIGINT) - CAST(cost_price * 100 AS BIGINT)) * 10000) * 2 + CAST(unit_price * 100 AS BIGINT)) // (2 * CAST(unit_price * 100 AS BIGINT))) / 100.0 END AS margin_pct, weight_kg, is_active, created_at, last_modified
  FROM (SELECT * FROM catalog_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, product_code DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, subcategory DESC NULLS LAST, brand DESC NULLS LAST, unit_price DESC NULLS LAST, cost_price DESC NULLS LAST, weight_kg DESC NULLS LAST, is_active DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
  WHERE unit_price > 0
)
SELECT product_id, product_code, product_name, category, subcategory, brand, unit_price, cost_price, margin_pct,
       CASE WHEN margin_pct >= 50 THEN 'High Margin' WHEN margin_pct >= 30 THEN 'Mid Margin'
            WHEN margin_pct >= 10 THEN 'Low Margin' ELSE 'Unknown' END AS margin_category,
       weight_kg, is_active, created_at
FROM silver_products
