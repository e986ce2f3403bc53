-- Orders, revenue and margin ratio per traffic source since 2025-06-01.
SELECT utm_source, orders, revenue, CASE WHEN revenue <> 0 THEN CAST(sign(margin) * ((2 * abs(CAST((margin) * 100 AS HUGEINT)) * 10000 + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) * sign(revenue) / 10000 AS DECIMAL(10,4)) END AS margin_pct
FROM (SELECT utm_source, CAST(sum(orders_count) AS BIGINT) AS orders,
             CAST(sum(attributed_revenue) AS DECIMAL(22,2)) AS revenue, sum(attributed_margin) AS margin
      FROM fct_channel_attribution WHERE order_date >= DATE '2025-06-01' GROUP BY utm_source)
