-- Daily revenue over all channels since 2025-04-02 with a seven-row trailing mean.
SELECT order_date, revenue, avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM (SELECT order_date, CAST(sum(gross_revenue) AS DECIMAL(22,2)) AS revenue FROM fct_revenue_daily
      WHERE order_date >= DATE '2025-04-02' GROUP BY order_date)
