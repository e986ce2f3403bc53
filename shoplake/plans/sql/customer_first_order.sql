-- Each customer's earliest completed order.
SELECT customer_id, min(order_ts) AS first_order_ts, CAST(min(order_ts) AS DATE) AS first_order_date
FROM stg_orders WHERE is_completed GROUP BY customer_id
