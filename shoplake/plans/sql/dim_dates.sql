-- Calendar attributes of every day in the whole years spanned by the order dates (weeks start on Sunday = 0).
WITH bounds AS (SELECT make_date(year(min(order_date)), 1, 1) AS lo, make_date(year(max(order_date)) + 1, 1, 1) AS hi
                FROM stg_orders),
days AS (SELECT CAST(d AS DATE) AS date_day
         FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY) g(d))
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year_number, CAST(quarter(date_day) AS INTEGER) AS quarter_number,
       CAST(month(date_day) AS INTEGER) AS month_number, strftime(date_day, '%Y-%m') AS year_month,
       strftime(date_day, '%b') AS month_short_name, CAST(weekofyear(date_day) AS INTEGER) AS iso_week,
       CAST(day(date_day) AS INTEGER) AS day_of_month, CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
       rpad(dayname(date_day), 9, ' ') AS day_name, dayofweek(date_day) IN (0, 6) AS is_weekend,
       CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
       CAST(date_trunc('quarter', date_day) AS DATE) AS quarter_start_date,
       CAST(date_trunc('year', date_day) AS DATE) AS year_start_date
FROM days
