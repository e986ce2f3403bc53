-- Every product with category names, lifetime sales over completed orders and velocity as of 2025-07-01.
SELECT p.product_id, p.sku, p.product_name, c.category_name,
       CASE WHEN c.category_id IS NOT NULL THEN coalesce(pc.category_name, c.category_name) END
         AS parent_category_name,
       p.unit_price, p.unit_cost, p.margin_pct, p.is_active,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold_lifetime,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(22,2)) AS revenue_lifetime,
       CAST(coalesce(s.margin, 0) AS DECIMAL(22,2)) AS margin_lifetime,
       s.last_sold_at,
       CASE WHEN s.last_sold_at IS NULL THEN 'never_sold'
            WHEN s.last_sold_at >= TIMESTAMP '2025-06-01 00:00:00' THEN 'fast_mover'
            WHEN s.last_sold_at >= TIMESTAMP '2025-01-02 00:00:00' THEN 'slow_mover'
            ELSE 'dead_inventory' END AS product_velocity
FROM stg_products p
LEFT JOIN stg_categories c ON c.category_id = p.category_id
LEFT JOIN stg_categories pc ON pc.category_id = c.parent_category_id
LEFT JOIN (
    SELECT i.product_id, sum(i.quantity) AS units, sum(i.line_revenue) AS revenue, sum(i.line_margin) AS margin,
           max(o.order_ts) AS last_sold_at
    FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id
    WHERE o.is_completed GROUP BY i.product_id) s ON s.product_id = p.product_id
