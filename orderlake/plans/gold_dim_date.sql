-- Expected result of the gold dim date query, stated in DuckDB SQL over the source tables.
WITH span AS (SELECT make_date(CAST(min(year(order_date)) AS INTEGER), 1, 1) AS d0,
                     make_date(CAST(max(year(order_date)) AS INTEGER), 12, 31) AS d1 FROM order_headers),
days AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM span)
SELECT calendar_date, CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(year(calendar_date) AS INTEGER) AS year, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(month(calendar_date) AS INTEGER) AS month, monthname(calendar_date) AS month_name,
       strftime(calendar_date, '%b') AS month_name_short, CAST(weekofyear(calendar_date) AS INTEGER) AS week_of_year,
       CAST(day(calendar_date) AS INTEGER) AS day_of_month, CAST(dayofweek(calendar_date) + 1 AS INTEGER) AS day_of_week,
       dayname(calendar_date) AS day_name, strftime(calendar_date, '%a') AS day_name_short,
       dayofweek(calendar_date) IN (0, 6) AS is_weekend, dayofweek(calendar_date) NOT IN (0, 6) AS is_weekday,
       CAST(year(calendar_date) AS INTEGER) AS fiscal_year, CAST(quarter(calendar_date) AS INTEGER) AS fiscal_quarter,
       'FY' || year(calendar_date) || 'Q' || quarter(calendar_date) AS fiscal_period,
       strftime(calendar_date, '%Y-%m') AS year_month, year(calendar_date) || '-Q' || quarter(calendar_date) AS year_quarter,
       calendar_date = last_day(calendar_date) AS is_month_end,
       FALSE AS is_holiday,
       year(calendar_date) = 2026 AND month(calendar_date) = 1 AS is_current_month,
       year(calendar_date) = 2026 AS is_current_year
FROM days
