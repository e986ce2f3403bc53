-- Rows read, quarantined for a missing required value, and loaded (one current row per key) per table.
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS rows_read,
       (SELECT count(*) FROM categories WHERE category_name IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT category_id FROM categories WHERE NOT (category_name IS NULL))) AS rows_loaded
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read,
       (SELECT count(*) FROM products WHERE sku IS NULL OR product_name IS NULL OR category_id IS NULL OR unit_price IS NULL OR unit_cost IS NULL OR created_at IS NULL OR updated_at IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE NOT (sku IS NULL OR product_name IS NULL OR category_id IS NULL OR unit_price IS NULL OR unit_cost IS NULL OR created_at IS NULL OR updated_at IS NULL))) AS rows_loaded
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read,
       (SELECT count(*) FROM customers WHERE email IS NULL OR signup_ts IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE NOT (email IS NULL OR signup_ts IS NULL))) AS rows_loaded
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_read,
       (SELECT count(*) FROM shop_orders WHERE customer_id IS NULL OR order_ts IS NULL OR status IS NULL OR subtotal IS NULL OR shipping_amount IS NULL OR tax_amount IS NULL OR discount_amount IS NULL OR grand_total IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders WHERE NOT (customer_id IS NULL OR order_ts IS NULL OR status IS NULL OR subtotal IS NULL OR shipping_amount IS NULL OR tax_amount IS NULL OR discount_amount IS NULL OR grand_total IS NULL))) AS rows_loaded
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows_read,
       (SELECT count(*) FROM order_items WHERE order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR unit_cost IS NULL OR line_total IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT order_item_id FROM order_items WHERE NOT (order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR unit_cost IS NULL OR line_total IS NULL))) AS rows_loaded
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS rows_read,
       (SELECT count(*) FROM payments WHERE order_id IS NULL OR payment_method IS NULL OR payment_status IS NULL OR amount IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT payment_id FROM payments WHERE NOT (order_id IS NULL OR payment_method IS NULL OR payment_status IS NULL OR amount IS NULL))) AS rows_loaded
UNION ALL
SELECT 'shipments' AS table_name, (SELECT count(*) FROM shipments) AS rows_read,
       (SELECT count(*) FROM shipments WHERE order_id IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT shipment_id FROM shipments WHERE NOT (order_id IS NULL))) AS rows_loaded
UNION ALL
SELECT 'web_sessions' AS table_name, (SELECT count(*) FROM web_sessions) AS rows_read,
       (SELECT count(*) FROM web_sessions WHERE started_at IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT session_id FROM web_sessions WHERE NOT (started_at IS NULL))) AS rows_loaded
UNION ALL
SELECT 'web_events' AS table_name, (SELECT count(*) FROM web_events) AS rows_read,
       (SELECT count(*) FROM web_events WHERE session_id IS NULL OR event_ts IS NULL OR event_name IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT event_id FROM web_events WHERE NOT (session_id IS NULL OR event_ts IS NULL OR event_name IS NULL))) AS rows_loaded
UNION ALL
SELECT 'currency_rates' AS table_name, (SELECT count(*) FROM currency_rates) AS rows_read,
       (SELECT count(*) FROM currency_rates WHERE currency_code IS NULL OR rate IS NULL) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM currency_rates WHERE NOT (currency_code IS NULL OR rate IS NULL))) AS rows_loaded
UNION ALL
SELECT 'product_snapshots' AS table_name, (SELECT count(*) FROM product_snapshots) AS rows_read,
       (SELECT count(*) FROM product_snapshots WHERE false) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT extract_date, product_id FROM product_snapshots WHERE NOT (false))) AS rows_loaded
