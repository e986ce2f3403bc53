-- Current clickstream events with event date and lower-cased name.
SELECT event_id, session_id, event_ts, CAST(event_ts AS DATE) AS event_date, lower(event_name) AS event_name,
       product_id, order_id
FROM web_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at DESC) = 1
