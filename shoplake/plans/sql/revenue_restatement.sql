-- Each day's revenue as reported at 07:00 of the next day and as known now.
WITH days AS (SELECT DISTINCT CAST(order_ts AS DATE) AS order_date FROM shop_orders),
known AS (
    SELECT d.order_date, o.order_id, max(o._ingested_at) AS at
    FROM days d JOIN shop_orders o ON o._ingested_at <= d.order_date + INTERVAL 31 HOUR
     AND o.order_id IN (SELECT x.order_id FROM shop_orders x WHERE CAST(x.order_ts AS DATE) = d.order_date)
    GROUP BY 1, 2),
versions AS (SELECT DISTINCT order_id, _ingested_at, CAST(order_ts AS DATE) AS order_date, grand_total,
                    lower(status) IN ('paid', 'shipped', 'delivered') AS done FROM shop_orders),
first AS (SELECT k.order_date, count(*) AS n, sum(v.grand_total) AS revenue
          FROM known k JOIN versions v ON v.order_id = k.order_id AND v._ingested_at = k.at AND v.order_date = k.order_date
          WHERE v.done GROUP BY 1),
now AS (SELECT order_date, count(*) AS n, sum(gross_amount) AS revenue FROM stg_orders WHERE is_completed GROUP BY 1)
SELECT coalesce(f.order_date, n.order_date), coalesce(f.n, 0), coalesce(f.revenue, 0), coalesce(n.n, 0),
       coalesce(n.revenue, 0), coalesce(n.revenue, 0) - coalesce(f.revenue, 0)
FROM first f FULL JOIN now n ON n.order_date = f.order_date
