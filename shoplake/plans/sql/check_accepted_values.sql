-- Values outside each enum column's allowed set among current landed rows, with their counts.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC) = 1),
pay AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC) = 1),
we AS (SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at DESC) = 1)
SELECT 'shop_orders' AS table_name, 'status' AS column_name, status AS value, count(*) AS occurrences FROM o
WHERE status IS NOT NULL AND status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded') GROUP BY status
UNION ALL SELECT 'payments', 'payment_status', payment_status, count(*) FROM pay
WHERE payment_status IS NOT NULL AND payment_status NOT IN ('captured', 'failed', 'refunded') GROUP BY payment_status
UNION ALL SELECT 'web_events', 'event_name', event_name, count(*) FROM we
WHERE event_name IS NOT NULL AND event_name NOT IN ('page_view', 'view_product', 'add_to_cart', 'checkout_start', 'purchase')
GROUP BY event_name
