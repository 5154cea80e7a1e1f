-- Expected result of the bronze ingest query, stated in DuckDB SQL over the source tables.
SELECT 'crm_customers' AS table_name, count(t.last_modified) AS rows_extracted, m.mark AS previous_watermark,
         coalesce(max(t.last_modified), m.mark) AS new_watermark,
         CASE WHEN count(t.last_modified) > 0 THEN 'SUCCESS' ELSE 'SKIPPED' END AS status
  FROM (SELECT (SELECT coalesce((SELECT last_watermark FROM load_marks WHERE table_name = 'crm_customers'
          ORDER BY updated_at DESC NULLS LAST, last_watermark DESC LIMIT 1), TIMESTAMP '1900-01-01 00:00:00')) AS mark) m LEFT JOIN crm_customers t ON t.last_modified > m.mark
  GROUP BY m.mark
UNION ALL
SELECT 'catalog_products' AS table_name, count(t.last_modified) AS rows_extracted, m.mark AS previous_watermark,
         coalesce(max(t.last_modified), m.mark) AS new_watermark,
         CASE WHEN count(t.last_modified) > 0 THEN 'SUCCESS' ELSE 'SKIPPED' END AS status
  FROM (SELECT (SELECT coalesce((SELECT last_watermark FROM load_marks WHERE table_name = 'catalog_products'
          ORDER BY updated_at DESC NULLS LAST, last_watermark DESC LIMIT 1), TIMESTAMP '1900-01-01 00:00:00')) AS mark) m LEFT JOIN catalog_products t ON t.last_modified > m.mark
  GROUP BY m.mark
UNION ALL
SELECT 'store_sites' AS table_name, count(t.created_at) AS rows_extracted, m.mark AS previous_watermark,
         coalesce(max(t.created_at), m.mark) AS new_watermark,
         CASE WHEN count(t.created_at) > 0 THEN 'SUCCESS' ELSE 'SKIPPED' END AS status
  FROM (SELECT (SELECT coalesce((SELECT last_watermark FROM load_marks WHERE table_name = 'store_sites'
          ORDER BY updated_at DESC NULLS LAST, last_watermark DESC LIMIT 1), TIMESTAMP '1900-01-01 00:00:00')) AS mark) m LEFT JOIN store_sites t ON t.created_at > m.mark
  GROUP BY m.mark
UNION ALL
SELECT 'order_headers' AS table_name, count(t.last_modified) AS rows_extracted, m.mark AS previous_watermark,
         coalesce(max(t.last_modified), m.mark) AS new_watermark,
         CASE WHEN count(t.last_modified) > 0 THEN 'SUCCESS' ELSE 'SKIPPED' END AS status
  FROM (SELECT (SELECT coalesce((SELECT last_watermark FROM load_marks WHERE table_name = 'order_headers'
          ORDER BY updated_at DESC NULLS LAST, last_watermark DESC LIMIT 1), TIMESTAMP '1900-01-01 00:00:00')) AS mark) m LEFT JOIN order_headers t ON t.last_modified > m.mark
  GROUP BY m.mark
UNION ALL
SELECT 'order_lines' AS table_name, count(t.last_modified) AS rows_extracted, m.mark AS previous_watermark,
         coalesce(max(t.last_modified), m.mark) AS new_watermark,
         CASE WHEN count(t.last_modified) > 0 THEN 'SUCCESS' ELSE 'SKIPPED' END AS status
  FROM (SELECT (SELECT coalesce((SELECT last_watermark FROM load_marks WHERE table_name = 'order_lines'
          ORDER BY updated_at DESC NULLS LAST, last_watermark DESC LIMIT 1), TIMESTAMP '1900-01-01 00:00:00')) AS mark) m LEFT JOIN order_lines t ON t.last_modified > m.mark
  GROUP BY m.mark
