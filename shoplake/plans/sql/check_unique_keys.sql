-- Repeated non-NULL key values among staged rows, and e-mails shared by current customers.
WITH v AS (
    SELECT 'stg_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value FROM stg_customers
    UNION ALL SELECT 'stg_products', 'product_id', CAST(product_id AS VARCHAR) FROM stg_products
    UNION ALL SELECT 'stg_products', 'sku', sku FROM stg_products
    UNION ALL SELECT 'stg_orders', 'order_id', CAST(order_id AS VARCHAR) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'order_item_id', CAST(order_item_id AS VARCHAR) FROM stg_order_items
    UNION ALL SELECT 'stg_payments', 'payment_id', CAST(payment_id AS VARCHAR) FROM stg_payments
    UNION ALL SELECT 'stg_shipments', 'shipment_id', CAST(shipment_id AS VARCHAR) FROM stg_shipments
    UNION ALL SELECT 'stg_web_sessions', 'session_id', session_id FROM stg_web_sessions
    UNION ALL SELECT 'stg_web_events', 'event_id', CAST(event_id AS VARCHAR) FROM stg_web_events
    UNION ALL SELECT 'stg_categories', 'category_id', CAST(category_id AS VARCHAR) FROM stg_categories
    UNION ALL SELECT 'customers', 'email', email FROM stg_customers)
SELECT model, column_name, value, count(*) AS occurrences FROM v WHERE value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
