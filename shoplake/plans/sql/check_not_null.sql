-- NULL counts of required columns over current landed rows, where above 0.
WITH c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC) = 1),
p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at DESC) = 1),
o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC) = 1),
i AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at DESC) = 1),
pay AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC) = 1),
sh AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY _ingested_at DESC) = 1),
ws AS (SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _ingested_at DESC) = 1),
we AS (SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at DESC) = 1),
n AS (
    SELECT 'customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows FROM c
    UNION ALL SELECT 'customers', 'signup_ts', count(*) FILTER (WHERE signup_ts IS NULL) FROM c
    UNION ALL SELECT 'products', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM p
    UNION ALL SELECT 'products', 'unit_cost', count(*) FILTER (WHERE unit_cost IS NULL) FROM p
    UNION ALL SELECT 'shop_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM o
    UNION ALL SELECT 'shop_orders', 'order_ts', count(*) FILTER (WHERE order_ts IS NULL) FROM o
    UNION ALL SELECT 'shop_orders', 'status', count(*) FILTER (WHERE status IS NULL) FROM o
    UNION ALL SELECT 'shop_orders', 'grand_total', count(*) FILTER (WHERE grand_total IS NULL) FROM o
    UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM i
    UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM i
    UNION ALL SELECT 'order_items', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM i
    UNION ALL SELECT 'payments', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM pay
    UNION ALL SELECT 'shipments', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM sh
    UNION ALL SELECT 'web_sessions', 'started_at', count(*) FILTER (WHERE started_at IS NULL) FROM ws
    UNION ALL SELECT 'web_events', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM we)
SELECT table_name, column_name, null_rows FROM n WHERE null_rows > 0
