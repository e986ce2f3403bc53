-- Orders whose subtotal differs from their line revenue by more than 0.02.
SELECT order_id, subtotal_amount, items_revenue,
       CAST(abs(subtotal_amount - coalesce(items_revenue, 0)) AS DECIMAL(22,2)) AS diff
FROM orders_enriched WHERE abs(subtotal_amount - coalesce(items_revenue, 0)) > 0.02
