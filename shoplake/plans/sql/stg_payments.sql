-- Current payments with lower-cased method and status and their flags.
SELECT payment_id, order_id, lower(payment_method) AS payment_method, lower(payment_status) AS payment_status,
       amount, paid_at,
       coalesce(lower(payment_status) = 'captured', false) AS is_captured,
       coalesce(lower(payment_status) = 'refunded', false) AS is_refunded,
       coalesce(lower(payment_status) = 'failed', false) AS is_failed
FROM payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC) = 1
