-- Current sessions with lower-cased device and campaign fields, defaults and duration in minutes.
SELECT session_id, customer_id, started_at, ended_at, CAST(started_at AS DATE) AS session_date,
       coalesce(lower(device), 'unknown') AS device,
       coalesce(lower(utm_source), 'direct') AS utm_source,
       coalesce(lower(utm_medium), 'none') AS utm_medium,
       coalesce(lower(utm_campaign), 'none') AS utm_campaign,
       CAST(date_diff('microsecond', started_at, ended_at) AS DOUBLE) / 1000000.0::DOUBLE / 60.0::DOUBLE
         AS session_minutes,
       customer_id IS NULL AS is_anonymous
FROM web_sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _ingested_at DESC) = 1
