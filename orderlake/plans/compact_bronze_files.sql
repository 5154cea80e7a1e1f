-- Expected result of the compact bronze files query, stated in DuckDB SQL over the source tables.
SELECT *, CAST(year(landed_at) AS INTEGER) AS _year, CAST(month(landed_at) AS INTEGER) AS _month
FROM order_lines
