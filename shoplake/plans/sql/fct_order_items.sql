-- Lines of known orders with their order's customer, date, status, channel and flags.
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.unit_cost, i.line_revenue,
       i.line_cost, i.line_margin, o.customer_id, o.order_date, o.order_status, o.order_channel,
       o.is_completed, o.is_refunded
FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id
