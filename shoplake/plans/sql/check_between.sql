-- Current rows whose value breaks a declared inclusive range.
WITH p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at DESC) = 1),
o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC) = 1),
i AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at DESC) = 1)
SELECT 'products.unit_price' AS rule, CAST(product_id AS VARCHAR) AS row_key, CAST(unit_price AS VARCHAR) AS value
FROM p WHERE unit_price < 0
UNION ALL SELECT 'shop_orders.grand_total', CAST(order_id AS VARCHAR), CAST(grand_total AS VARCHAR) FROM o WHERE grand_total < 0
UNION ALL SELECT 'order_items.quantity', CAST(order_item_id AS VARCHAR), CAST(quantity AS VARCHAR) FROM i WHERE quantity < 1
UNION ALL SELECT 'stg_products.margin_pct', CAST(product_id AS VARCHAR), CAST(margin_pct AS VARCHAR) FROM stg_products
WHERE margin_pct < -1 OR margin_pct > 1
