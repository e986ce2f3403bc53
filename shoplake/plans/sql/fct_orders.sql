-- Order fact of every status with margin share and new/repeat type.
SELECT e.order_id, e.customer_id, e.order_ts, e.order_date, e.order_status, e.order_channel, e.currency,
       e.primary_payment_method, e.subtotal_amount, e.shipping_amount, e.tax_amount, e.discount_amount,
       e.gross_amount AS gross_revenue, e.items_quantity, e.items_count, e.items_revenue, e.items_cost,
       e.items_margin AS gross_margin,
       CASE WHEN e.items_revenue > 0 THEN CAST(sign(e.items_margin) * ((2 * abs(CAST((e.items_margin) * 100 AS HUGEINT)) * 10000 + CAST((e.items_revenue) * 100 AS HUGEINT)) // (2 * CAST((e.items_revenue) * 100 AS HUGEINT))) / 10000 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END
         AS margin_pct,
       CASE WHEN e.order_date = f.first_order_date THEN 'new' ELSE 'repeat' END AS customer_order_type,
       e.is_completed, e.is_cancelled, e.is_refunded, e.shipped_at, e.delivered_at, e.transit_days
FROM orders_enriched e LEFT JOIN customer_first_order f ON f.customer_id = e.customer_id
