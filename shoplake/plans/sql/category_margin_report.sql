-- Revenue, margin and margin ratio per parent category since 2025-06-01.
SELECT parent_category_name, revenue, margin,
       CASE WHEN revenue <> 0 THEN CAST(sign(margin) * ((2 * abs(CAST((margin) * 100 AS HUGEINT)) * 10000 + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) * sign(revenue) / 10000 AS DECIMAL(10,4)) END AS margin_pct
FROM (SELECT parent_category_name, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue,
             CAST(sum(margin) AS DECIMAL(22,2)) AS margin
      FROM fct_margin_by_category WHERE order_date >= DATE '2025-06-01' GROUP BY parent_category_name)
