-- Daily revenue rows of 2025-06-30.
SELECT * FROM fct_revenue_daily WHERE order_date = DATE '2025-06-30'
