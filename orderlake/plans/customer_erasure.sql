-- Expected result of the customer erasure query, stated in DuckDB SQL over the source tables.
WITH history AS (
  WITH daily AS (SELECT customer_id, array_to_string(list_transform(string_split(trim(first_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name, array_to_string(list_transform(string_split(trim(last_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
           lower(trim(email, ' ')) AS email, phone, address_line1, address_line2,
           array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city, upper(trim(country, ' ')) AS country, postal_code, date_of_birth,
           upper(trim(gender, ' ')) AS gender, array_to_string(list_transform(string_split(trim(loyalty_tier, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS loyalty_tier,
           created_at, last_modified, is_active,
           regexp_matches(lower(trim(email, ' ')), '^[^@\s]+@[^@\s]+\.[^@\s]+$') AS email_valid,
           CAST(floor(date_diff('day', date_of_birth, DATE '2026-01-01') / 365.25) AS INTEGER) AS age,
           sha256(CAST(customer_id AS VARCHAR) || '|' || coalesce(lower(trim(email, ' ')), '')) AS customer_sk
    FROM (SELECT * FROM crm_customers WHERE TRUE QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(last_modified AS DATE) ORDER BY last_modified DESC NULLS LAST, landed_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address_line1 DESC NULLS LAST, address_line2 DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, postal_code DESC NULLS LAST, date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, loyalty_tier DESC NULLS LAST, created_at DESC NULLS LAST, is_active DESC NULLS LAST) = 1)),
  flagged AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR address_line1 IS DISTINCT FROM lag(address_line1) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR country IS DISTINCT FROM lag(country) OVER w OR email IS DISTINCT FROM lag(email) OVER w OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER w THEN 1 ELSE 0 END AS opens
    FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY last_modified)
  ), versioned AS (
    SELECT *, CAST(sum(opens) OVER (PARTITION BY customer_id ORDER BY last_modified ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS scd_version
    FROM flagged
  ), collapsed AS (
    SELECT *, min(last_modified) OVER (PARTITION BY customer_id, scd_version) AS effective_start_date
    FROM versioned
    QUALIFY row_number() OVER (PARTITION BY customer_id, scd_version ORDER BY last_modified DESC) = 1
  )
  SELECT customer_id, first_name, last_name, email, phone, address_line1, address_line2, city, country, postal_code, date_of_birth, gender, loyalty_tier, created_at, last_modified, is_active, email_valid, age, customer_sk, effective_start_date,
         lead(effective_start_date) OVER (PARTITION BY customer_id ORDER BY scd_version) AS effective_end_date,
         lead(effective_start_date) OVER (PARTITION BY customer_id ORDER BY scd_version) IS NULL AS is_current,
         scd_version
  FROM collapsed
), marked AS (
  SELECT *, NOT arg_max(is_active, scd_version) OVER (PARTITION BY customer_id) AS erased,
         scd_version = max(scd_version) OVER (PARTITION BY customer_id) AS is_last
  FROM history
)
SELECT * EXCLUDE (erased, is_last) REPLACE (
         CASE WHEN NOT erased THEN first_name END AS first_name, CASE WHEN NOT erased THEN last_name END AS last_name,
         CASE WHEN NOT erased THEN email END AS email, CASE WHEN NOT erased THEN phone END AS phone,
         CASE WHEN NOT erased THEN address_line1 END AS address_line1,
         CASE WHEN NOT erased THEN address_line2 END AS address_line2,
         CASE WHEN NOT erased THEN postal_code END AS postal_code,
         CASE WHEN NOT erased THEN date_of_birth END AS date_of_birth,
         CASE WHEN erased THEN sha256(CAST(customer_id AS VARCHAR)) ELSE customer_sk END AS customer_sk,
         CASE WHEN erased AND is_last THEN last_modified ELSE effective_end_date END AS effective_end_date,
         is_current AND NOT (erased AND is_last) AS is_current)
FROM marked
