-- Every customer with lifetime totals over completed orders and an activity segment as of 2025-07-01.
SELECT c.customer_id, c.email, c.first_name || ' ' || c.last_name AS full_name, c.country_code, c.city,
       c.acquisition_channel, c.signup_date,
       CAST(r.first_order_ts AS DATE) AS first_order_date,
       CAST(date_trunc('month', CAST(r.first_order_ts AS DATE)) AS DATE) AS cohort_month,
       CAST(coalesce(r.lifetime_orders, 0) AS BIGINT) AS lifetime_orders,
       CAST(coalesce(r.lifetime_revenue, 0) AS DECIMAL(22,2)) AS lifetime_revenue,
       CAST(coalesce(r.lifetime_margin, 0) AS DECIMAL(22,2)) AS lifetime_margin,
       CAST(coalesce(r.lifetime_refunded, 0) AS DECIMAL(22,2)) AS lifetime_refunded,
       r.last_order_ts,
       CASE WHEN coalesce(r.lifetime_orders, 0) = 0 THEN 'never_purchased'
            WHEN r.last_order_ts >= TIMESTAMP '2025-06-01 00:00:00' THEN 'active'
            WHEN r.last_order_ts >= TIMESTAMP '2025-04-02 00:00:00' THEN 'at_risk'
            ELSE 'churned' END AS customer_segment
FROM stg_customers c
LEFT JOIN (
    SELECT customer_id, count(*) FILTER (WHERE is_completed) AS lifetime_orders,
           sum(gross_amount) FILTER (WHERE is_completed) AS lifetime_revenue,
           sum(items_margin) FILTER (WHERE is_completed) AS lifetime_margin,
           max(order_ts) FILTER (WHERE is_completed) AS last_order_ts,
           min(order_ts) FILTER (WHERE is_completed) AS first_order_ts,
           sum(gross_amount) FILTER (WHERE is_refunded) AS lifetime_refunded
    FROM orders_enriched GROUP BY customer_id) r ON r.customer_id = c.customer_id
