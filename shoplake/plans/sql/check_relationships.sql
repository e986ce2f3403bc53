-- Current child rows whose non-NULL reference has no parent key.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC) = 1),
i AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at DESC) = 1),
pay AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC) = 1),
sh AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY _ingested_at DESC) = 1),
we AS (SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at DESC) = 1)
SELECT 'shop_orders.customer_id' AS relation, CAST(order_id AS VARCHAR) AS child_key, CAST(customer_id AS VARCHAR) AS missing_value
FROM o WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'order_items.order_id', CAST(order_item_id AS VARCHAR), CAST(order_id AS VARCHAR)
FROM i WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_items.product_id', CAST(order_item_id AS VARCHAR), CAST(product_id AS VARCHAR)
FROM i WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'payments.order_id', CAST(payment_id AS VARCHAR), CAST(order_id AS VARCHAR)
FROM pay WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'shipments.order_id', CAST(shipment_id AS VARCHAR), CAST(order_id AS VARCHAR)
FROM sh WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'web_events.session_id', CAST(event_id AS VARCHAR), session_id
FROM we WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM web_sessions WHERE session_id IS NOT NULL)
