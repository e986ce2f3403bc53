-- Daily margin over all channels since 2025-04-02 with a seven-row trailing mean.
SELECT order_date, margin, avg(CAST(margin AS DOUBLE)) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM (SELECT order_date, CAST(sum(gross_margin) AS DECIMAL(22,2)) AS margin FROM fct_revenue_daily
      WHERE order_date >= DATE '2025-04-02' GROUP BY order_date)
