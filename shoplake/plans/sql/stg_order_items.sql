-- Current order lines with revenue (the landed total), cost and margin.
SELECT order_item_id, order_id, product_id, quantity, unit_price, unit_cost,
       line_total AS line_revenue,
       CAST(unit_cost * quantity AS DECIMAL(12,2)) AS line_cost,
       CAST(line_total - CAST(unit_cost * quantity AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS line_margin
FROM order_items
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at DESC) = 1
