-- One row per order with its lines, payments and shipments rolled up before joining.
SELECT o.order_id, o.customer_id, o.order_ts, o.order_date, o.order_status, o.order_channel, o.currency,
       o.subtotal_amount, o.shipping_amount, o.tax_amount, o.discount_amount, o.gross_amount,
       i.items_quantity, i.items_count, i.items_revenue, i.items_cost, i.items_margin,
       p.captured_at, p.has_capture, p.has_failed_attempt, p.has_refund, p.primary_payment_method,
       s.shipped_at, s.delivered_at, s.transit_days, o.is_completed, o.is_cancelled, o.is_refunded
FROM stg_orders o
LEFT JOIN (
    SELECT order_id, CAST(sum(quantity) AS BIGINT) AS items_quantity, count(*) AS items_count,
           CAST(sum(line_revenue) AS DECIMAL(22,2)) AS items_revenue,
           CAST(sum(line_cost) AS DECIMAL(22,2)) AS items_cost,
           CAST(sum(line_margin) AS DECIMAL(22,2)) AS items_margin
    FROM stg_order_items GROUP BY order_id) i ON i.order_id = o.order_id
LEFT JOIN (
    SELECT order_id, max(paid_at) FILTER (WHERE is_captured) AS captured_at,
           bool_or(is_captured) AS has_capture, bool_or(is_failed) AS has_failed_attempt,
           bool_or(is_refunded) AS has_refund,
           max(payment_method) FILTER (WHERE is_captured) AS primary_payment_method
    FROM stg_payments GROUP BY order_id) p ON p.order_id = o.order_id
LEFT JOIN (
    SELECT order_id, min(shipped_at) AS shipped_at, min(delivered_at) AS delivered_at,
           avg(transit_days) AS transit_days
    FROM stg_shipments GROUP BY order_id) s ON s.order_id = o.order_id
