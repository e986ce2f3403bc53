-- Orders stamped after 2025-07-03 00:00, one day past the run time.
SELECT order_id, customer_id, order_ts FROM stg_orders WHERE order_ts > TIMESTAMP '2025-07-03 00:00:00'
