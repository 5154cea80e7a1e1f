-- Expected result of the silver customers scd2 query, stated in DuckDB SQL over the source tables.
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
  FROM (SELECT * FROM crm_customers WHERE last_modified > TIMESTAMP '2025-12-15 00:00:00' QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address_line1 DESC NULLS LAST, address_line2 DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, postal_code DESC NULLS LAST, date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, loyalty_tier DESC NULLS LAST, created_at DESC NULLS LAST, is_active DESC NULLS LAST) = 1))
SELECT a.customer_id, a.first_name, a.last_name, a.email, a.phone, a.address_line1, a.address_line2, a.city, a.country, a.postal_code, a.date_of_birth, a.gender, a.loyalty_tier, a.created_at, a.last_modified, a.is_active, a.email_valid, a.age, a.customer_sk, TIMESTAMP '2025-12-15 00:00:00' AS effective_start_date, NULL::TIMESTAMP AS effective_end_date, TRUE AS is_current, 1 AS scd_version
FROM load1 a WHERE a.customer_id NOT IN (SELECT customer_id FROM load2)
UNION ALL
SELECT a.customer_id, a.first_name, a.last_name, a.email, a.phone, a.address_line1, a.address_line2, a.city, a.country, a.postal_code, a.date_of_birth, a.gender, a.loyalty_tier, a.created_at, a.last_modified, a.is_active, a.email_valid, a.age, a.customer_sk, TIMESTAMP '2025-12-15 00:00:00', TIMESTAMP '2026-01-01 00:00:00', FALSE, 1
FROM load1 a JOIN load2 b USING (customer_id) WHERE a.address_line1 IS DISTINCT FROM b.address_line1 OR a.city IS DISTINCT FROM b.city OR a.country IS DISTINCT FROM b.country OR a.email IS DISTINCT FROM b.email OR a.loyalty_tier IS DISTINCT FROM b.loyalty_tier
UNION ALL
SELECT b.customer_id, b.first_name, b.last_name, b.email, b.phone, b.address_line1, b.address_line2, b.city, b.country, b.postal_code, b.date_of_birth, b.gender, b.loyalty_tier, b.created_at, b.last_modified, b.is_active, b.email_valid, b.age, b.customer_sk, TIMESTAMP '2026-01-01 00:00:00', NULL::TIMESTAMP, TRUE, 2
FROM load1 a JOIN load2 b USING (customer_id) WHERE a.address_line1 IS DISTINCT FROM b.address_line1 OR a.city IS DISTINCT FROM b.city OR a.country IS DISTINCT FROM b.country OR a.email IS DISTINCT FROM b.email OR a.loyalty_tier IS DISTINCT FROM b.loyalty_tier
UNION ALL
SELECT b.customer_id, b.first_name, b.last_name, b.email, b.phone, b.address_line1, b.address_line2, b.city, b.country, b.postal_code, b.date_of_birth, b.gender, b.loyalty_tier, b.created_at, b.last_modified, b.is_active, b.email_valid, b.age, b.customer_sk, TIMESTAMP '2025-12-15 00:00:00', NULL::TIMESTAMP, TRUE, 1
FROM load1 a JOIN load2 b USING (customer_id) WHERE NOT (a.address_line1 IS DISTINCT FROM b.address_line1 OR a.city IS DISTINCT FROM b.city OR a.country IS DISTINCT FROM b.country OR a.email IS DISTINCT FROM b.email OR a.loyalty_tier IS DISTINCT FROM b.loyalty_tier)
UNION ALL
SELECT b.customer_id, b.first_name, b.last_name, b.email, b.phone, b.address_line1, b.address_line2, b.city, b.country, b.postal_code, b.date_of_birth, b.gender, b.loyalty_tier, b.created_at, b.last_modified, b.is_active, b.email_valid, b.age, b.customer_sk, TIMESTAMP '2026-01-01 00:00:00', NULL::TIMESTAMP, TRUE, 1
FROM load2 b WHERE b.customer_id NOT IN (SELECT customer_id FROM load1)
