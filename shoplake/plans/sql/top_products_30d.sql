-- The 25 products with the greatest completed-line revenue since 2025-06-01.
SELECT p.sku, p.product_name, p.parent_category_name, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.line_revenue) AS DECIMAL(22,2)) AS revenue, CAST(sum(i.line_margin) AS DECIMAL(22,2)) AS margin
FROM fct_order_items i JOIN product_categories p ON p.product_id = i.product_id
WHERE i.is_completed AND i.order_date >= DATE '2025-06-01'
GROUP BY p.product_id, p.sku, p.product_name, p.parent_category_name
ORDER BY revenue DESC, p.sku ASC LIMIT 25
