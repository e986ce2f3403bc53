-- Completed orders by first-order month and calendar months since the first order.
SELECT CAST(date_trunc('month', f.first_order_date) AS DATE) AS cohort_month,
       CAST(12 * (year(o.order_date) - year(f.first_order_date)) + month(o.order_date) - month(f.first_order_date)
            AS INTEGER) AS months_since_first_order,
       count(DISTINCT o.customer_id) AS active_customers, count(*) AS orders_count,
       CAST(sum(o.gross_revenue) AS DECIMAL(22,2)) AS cohort_revenue
FROM fct_orders o JOIN customer_first_order f ON f.customer_id = o.customer_id
WHERE o.is_completed GROUP BY 1, 2
