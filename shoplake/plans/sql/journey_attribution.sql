-- Every session of the last 30 days before an order, and the one that bought it, gets an equal share of the order.
WITH touch AS (
    SELECT o.order_id, s.session_id
    FROM fct_orders o JOIN stg_web_sessions s ON s.customer_id = o.customer_id
         AND s.started_at BETWEEN o.order_ts - INTERVAL 30 DAY AND o.order_ts
    WHERE o.is_completed
    UNION
    SELECT e.order_id, arg_min(e.session_id, (e.event_ts, e.event_id))
    FROM stg_web_events e JOIN stg_web_sessions s ON s.session_id = e.session_id
    WHERE e.event_name = 'purchase' AND e.order_id IS NOT NULL GROUP BY e.order_id),
shared AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY order_id) AS share FROM touch)
SELECT o.order_date, coalesce(s.utm_source, 'unattributed') AS utm_source,
       coalesce(s.utm_medium, 'unattributed') AS utm_medium, coalesce(s.utm_campaign, 'unattributed') AS utm_campaign,
       count(DISTINCT o.order_id) AS orders_count, sum(o.gross_revenue::DOUBLE * coalesce(t.share, 1)) AS attributed_revenue,
       sum(coalesce(o.gross_margin, 0)::DOUBLE * coalesce(t.share, 1)) AS attributed_margin
FROM fct_orders o LEFT JOIN shared t ON t.order_id = o.order_id LEFT JOIN stg_web_sessions s ON s.session_id = t.session_id
WHERE o.is_completed GROUP BY 1, 2, 3, 4
