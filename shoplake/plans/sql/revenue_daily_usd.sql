-- Completed-order revenue by day and channel in USD at the rate in force on each order's date.
WITH per_day AS (
    SELECT currency_code, rate_date, min(rate) AS lo, max(rate) AS hi FROM currency_rates
    WHERE currency_code IS NOT NULL AND rate IS NOT NULL AND rate_date IS NOT NULL GROUP BY 1, 2),
lookup AS (
    SELECT currency_code, rate_date AS valid_from,
           lead(rate_date) OVER (PARTITION BY currency_code ORDER BY rate_date) AS valid_to,
           CASE WHEN lo = hi THEN lo END AS rate
    FROM per_day)
SELECT o.order_date, o.order_channel, count(*) AS orders_count,
       count(*) FILTER (WHERE l.rate IS NULL) AS unconverted_orders,
       CAST(coalesce(sum(round(o.gross_revenue * l.rate, 2)), 0) AS DECIMAL(22,2)) AS gross_revenue_usd
FROM fct_orders o
LEFT JOIN lookup l ON l.currency_code = o.currency AND l.valid_from <= o.order_date
                  AND (l.valid_to IS NULL OR o.order_date < l.valid_to)
WHERE o.is_completed
GROUP BY 1, 2
