-- Completed orders not fully delivered ten days after they were placed.
SELECT order_id, customer_id, order_ts, order_ts + INTERVAL 10 DAY AS due_ts, parcels, delivered_at,
       CASE WHEN parcels = 0 THEN 'not_shipped' WHEN delivered_at IS NULL THEN 'not_delivered' ELSE 'late' END AS breach,
       epoch(coalesce(delivered_at, TIMESTAMP '2025-07-01') - (order_ts + INTERVAL 10 DAY)) / 86400 AS days_late
FROM (SELECT o.order_id, o.customer_id, o.order_ts, count(s.shipment_id) AS parcels,
             CASE WHEN count(s.shipment_id) = count(s.delivered_at) THEN max(s.delivered_at) END AS delivered_at
      FROM stg_orders o LEFT JOIN stg_shipments s ON s.order_id = o.order_id
      WHERE o.is_completed GROUP BY 1, 2, 3)
WHERE order_ts + INTERVAL 10 DAY < TIMESTAMP '2025-07-01'
  AND (delivered_at IS NULL OR delivered_at > order_ts + INTERVAL 10 DAY)
