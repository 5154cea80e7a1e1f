-- Expected result of the gold dim store query, stated in DuckDB SQL over the source tables.
WITH silver_stores AS (
  SELECT store_id, upper(trim(store_code, ' ')) AS store_code, trim(store_name, ' ') AS store_name, store_type,
         array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city, region, upper(trim(country, ' ')) AS country, manager_name, open_date,
         is_active, created_at
  FROM (SELECT * FROM store_sites QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY landed_at DESC NULLS LAST, store_code DESC NULLS LAST, store_name DESC NULLS LAST, store_type DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST, country DESC NULLS LAST, manager_name DESC NULLS LAST, open_date DESC NULLS LAST, is_active DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
)
SELECT store_id, store_code, store_name, store_type, city, region, country, manager_name, open_date, is_active
FROM silver_stores
