-- Age in hours at 2025-07-03 00:00 of each landed table's newest row.
WITH l AS (
    SELECT 'customers' AS table_name, max(_ingested_at) AS latest_ingested_at FROM customers
    UNION ALL SELECT 'categories', max(_ingested_at) FROM categories
    UNION ALL SELECT 'products', max(_ingested_at) FROM products
    UNION ALL SELECT 'shop_orders', max(_ingested_at) FROM shop_orders
    UNION ALL SELECT 'order_items', max(_ingested_at) FROM order_items
    UNION ALL SELECT 'payments', max(_ingested_at) FROM payments
    UNION ALL SELECT 'shipments', max(_ingested_at) FROM shipments
    UNION ALL SELECT 'web_sessions', max(_ingested_at) FROM web_sessions
    UNION ALL SELECT 'web_events', max(_ingested_at) FROM web_events)
SELECT table_name, latest_ingested_at, age_hours,
       CASE WHEN age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT *, CAST(date_diff('microsecond', latest_ingested_at, TIMESTAMP '2025-07-03 00:00:00') AS DOUBLE)
                / 3600000000.0::DOUBLE AS age_hours FROM l)
