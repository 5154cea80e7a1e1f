-- Expected result of the customers cleaned query, stated in DuckDB SQL over the source tables.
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
)
SELECT customer_id, first_name, last_name, email, phone, address_line1, address_line2, city, country, postal_code, date_of_birth, gender, loyalty_tier, created_at, last_modified, is_active, email_valid, age, customer_sk FROM customers_cleaned
