-- Expected result of the customer change log query, stated in DuckDB SQL over the source tables.
WITH load1 AS (SELECT customer_id, array_to_string(list_transform(string_split(trim(first_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name, array_to_string(list_transform(string_split(trim(last_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
         lower(trim(email, ' ')) AS email, phone, address_line1, address_line2,
         array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city, upper(trim(country, ' ')) AS country, postal_code, date_of_birth,
         upper(trim(gender, ' ')) AS gender, array_to_string(list_transform(string_split(trim(loyalty_tier, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS loyalty_tier,
         created_at, last_modified, is_active,
         regexp_matches(lower(trim(email, ' ')), '^[^@\s]+@[^@\s]+\.[^@\s]+$') AS email_valid,
         CAST(floor(date_diff('day', date_of_birth, DATE '2026-01-01') / 365.25) AS INTEGER) AS age,
         sha256(CAST(customer_id AS VARCHAR) || '|' || coalesce(lower(trim(email, ' ')), '')) AS customer_sk
  FROM (SELECT * FROM crm_customers WHERE last_modified <= TIMESTAMP '2025-12-15 00:00:00' QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address_line1 DESC NULLS LAST, address_line2 DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, postal_code DESC NULLS LAST, date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, loyalty_tier DESC NULLS LAST, created_at DESC NULLS LAST, is_active DESC NULLS LAST) = 1)),
load2 AS (SELECT customer_id, array_to_string(list_transform(string_split(trim(first_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name, array_to_string(list_transform(string_split(trim(last_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
         lower(trim(email, ' ')) AS email, phone, address_line1, address_line2,
         array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city, upper(trim(country, ' ')) AS country, postal_code, date_of_birth,
         upper(trim(gender, ' ')) AS gender, array_to_string(list_transform(string_split(trim(loyalty_tier, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS loyalty_tier,
         created_at, last_modified, is_active,
         regexp_matches(lower(trim(email, ' ')), '^[^@\s]+@[^@\s]+\.[^@\s]+$') AS email_valid,
         CAST(floor(date_diff('day', date_of_birth, DATE '2026-01-01') / 365.25) AS INTEGER) AS age,
         sha256(CAST(customer_id AS VARCHAR) || '|' || coalesce(lower(trim(email, ' ')), '')) AS customer_sk
  FROM (SELECT * FROM crm_customers WHERE last_modified > TIMESTAMP '2025-12-15 00:00:00' QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address_line1 DESC NULLS LAST, address_line2 DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, postal_code DESC NULLS LAST, date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, loyalty_tier DESC NULLS LAST, created_at DESC NULLS LAST, is_active DESC NULLS LAST) = 1)),
diff AS (
  SELECT b.customer_id, a.customer_id IS NULL AS is_new,
         list_transform(list_filter([{'n': 'address_line1', 'c': a.customer_id IS NULL OR a.address_line1 IS DISTINCT FROM b.address_line1}, {'n': 'city', 'c': a.customer_id IS NULL OR a.city IS DISTINCT FROM b.city}, {'n': 'country', 'c': a.customer_id IS NULL OR a.country IS DISTINCT FROM b.country}, {'n': 'email', 'c': a.customer_id IS NULL OR a.email IS DISTINCT FROM b.email}, {'n': 'loyalty_tier', 'c': a.customer_id IS NULL OR a.loyalty_tier IS DISTINCT FROM b.loyalty_tier}], lambda x: x.c), lambda x: x.n) AS changed_columns,
         [{'k': 'address_line1', 'v': CAST(a.address_line1 AS VARCHAR)}, {'k': 'city', 'v': CAST(a.city AS VARCHAR)}, {'k': 'country', 'v': CAST(a.country AS VARCHAR)}, {'k': 'email', 'v': CAST(a.email AS VARCHAR)}, {'k': 'loyalty_tier', 'v': CAST(a.loyalty_tier AS VARCHAR)}] AS old_kv, [{'k': 'address_line1', 'v': CAST(b.address_line1 AS VARCHAR)}, {'k': 'city', 'v': CAST(b.city AS VARCHAR)}, {'k': 'country', 'v': CAST(b.country AS VARCHAR)}, {'k': 'email', 'v': CAST(b.email AS VARCHAR)}, {'k': 'loyalty_tier', 'v': CAST(b.loyalty_tier AS VARCHAR)}] AS new_kv
  FROM load2 b LEFT JOIN load1 a ON a.customer_id = b.customer_id
)
SELECT customer_id, CASE WHEN is_new THEN 'NEW' ELSE 'SCD2' END AS change_type, changed_columns,
       CASE WHEN is_new THEN NULL ELSE CAST(to_json(map_from_entries(list_transform(list_filter(old_kv, lambda x: list_contains(changed_columns, x.k)), lambda x: {'key': x.k, 'value': x.v}))) AS VARCHAR) END AS old_values,
       CAST(to_json(map_from_entries(list_transform(list_filter(new_kv, lambda x: list_contains(changed_columns, x.k)), lambda x: {'key': x.k, 'value': x.v}))) AS VARCHAR) AS new_values,
       TIMESTAMP '2026-01-01 00:00:00' AS detected_at
FROM diff WHERE len(changed_columns) > 0
