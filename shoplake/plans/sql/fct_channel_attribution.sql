-- Completed orders by day and the campaign of the session of their earliest purchase event.
SELECT o.order_date, coalesce(t.utm_source, 'unattributed') AS utm_source,
       coalesce(t.utm_medium, 'unattributed') AS utm_medium,
       coalesce(t.utm_campaign, 'unattributed') AS utm_campaign,
       count(*) AS orders_count, count(DISTINCT o.customer_id) AS unique_customers,
       CAST(sum(o.gross_revenue) AS DECIMAL(22,2)) AS attributed_revenue,
       CAST(sum(o.gross_margin) AS DECIMAL(22,2)) AS attributed_margin
FROM fct_orders o
LEFT JOIN (
    SELECT e.order_id, s.utm_source, s.utm_medium, s.utm_campaign
    FROM stg_web_events e JOIN stg_web_sessions s ON s.session_id = e.session_id
    WHERE e.event_name = 'purchase' AND e.order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.order_id ORDER BY e.event_ts, e.event_id) = 1) t
  ON t.order_id = o.order_id
WHERE o.is_completed GROUP BY 1, 2, 3, 4
