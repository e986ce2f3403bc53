-- Completed lines of known products by day and parent category.
SELECT order_date, parent_category_name, units_sold, revenue, cost, margin,
       CASE WHEN revenue > 0 THEN CAST(sign(margin) * ((2 * abs(CAST((margin) * 100 AS HUGEINT)) * 10000 + CAST((revenue) * 100 AS HUGEINT)) // (2 * CAST((revenue) * 100 AS HUGEINT))) / 10000 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS margin_pct
FROM (
    SELECT i.order_date, p.parent_category_name, CAST(sum(i.quantity) AS BIGINT) AS units_sold,
           CAST(sum(i.line_revenue) AS DECIMAL(22,2)) AS revenue, CAST(sum(i.line_cost) AS DECIMAL(22,2)) AS cost,
           CAST(sum(i.line_margin) AS DECIMAL(22,2)) AS margin
    FROM fct_order_items i JOIN product_categories p ON p.product_id = i.product_id
    WHERE i.is_completed GROUP BY i.order_date, p.parent_category_name)
