-- Current order headers with lower-cased status and channel, defaults and status flags.
SELECT order_id, customer_id, order_ts, CAST(order_ts AS DATE) AS order_date,
       lower(status) AS order_status, coalesce(lower(channel), 'unknown') AS order_channel,
       coalesce(currency, 'USD') AS currency,
       subtotal AS subtotal_amount, shipping_amount, tax_amount, discount_amount, grand_total AS gross_amount,
       coalesce(lower(status) IN ('paid', 'shipped', 'delivered'), false) AS is_completed,
       coalesce(lower(status) = 'cancelled', false) AS is_cancelled,
       coalesce(lower(status) = 'refunded', false) AS is_refunded
FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC) = 1
