-- Each order's latest landed version.
SELECT order_id, customer_id, order_ts, status, channel, currency, subtotal, shipping_amount, tax_amount,
       discount_amount, grand_total, _ingested_at
FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC) = 1
