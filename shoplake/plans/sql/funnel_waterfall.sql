-- Totals of the five funnel stages since 2025-06-01, in stage order.
WITH t AS (SELECT coalesce(sum(sessions), 0) AS s1, coalesce(sum(product_views), 0) AS s2,
                  coalesce(sum(add_to_carts), 0) AS s3, coalesce(sum(checkouts), 0) AS s4,
                  coalesce(sum(purchases), 0) AS s5
           FROM fct_funnel_daily WHERE session_date >= DATE '2025-06-01')
SELECT 1 AS stage_order, 'sessions' AS stage, CAST(s1 AS BIGINT) AS total FROM t
UNION ALL SELECT 2, 'product_views', CAST(s2 AS BIGINT) FROM t
UNION ALL SELECT 3, 'add_to_carts', CAST(s3 AS BIGINT) FROM t
UNION ALL SELECT 4, 'checkouts', CAST(s4 AS BIGINT) FROM t
UNION ALL SELECT 5, 'purchases', CAST(s5 AS BIGINT) FROM t
