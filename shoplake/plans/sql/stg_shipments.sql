-- Current shipments with fractional transit days.
SELECT shipment_id, order_id, carrier, shipped_at, delivered_at, tracking_no,
       CAST(date_diff('microsecond', shipped_at, delivered_at) AS DOUBLE) / 1000000.0::DOUBLE / 86400.0::DOUBLE
         AS transit_days
FROM shipments
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY _ingested_at DESC) = 1
