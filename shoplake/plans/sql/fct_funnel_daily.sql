-- Sessions reaching each funnel stage by day, source and device, with stage-to-stage rates.
SELECT session_date, utm_source, device, sessions, product_views, add_to_carts, checkouts, purchases,
       CASE WHEN sessions > 0 THEN CAST(sign(product_views) * ((2 * abs(CAST(product_views AS HUGEINT)) * 10000 + CAST(sessions AS HUGEINT)) // (2 * CAST(sessions AS HUGEINT))) / 10000 AS DECIMAL(10,4)) END AS pdp_rate,
       CASE WHEN product_views > 0 THEN CAST(sign(add_to_carts) * ((2 * abs(CAST(add_to_carts AS HUGEINT)) * 10000 + CAST(product_views AS HUGEINT)) // (2 * CAST(product_views AS HUGEINT))) / 10000 AS DECIMAL(10,4)) END AS atc_rate,
       CASE WHEN add_to_carts > 0 THEN CAST(sign(checkouts) * ((2 * abs(CAST(checkouts AS HUGEINT)) * 10000 + CAST(add_to_carts AS HUGEINT)) // (2 * CAST(add_to_carts AS HUGEINT))) / 10000 AS DECIMAL(10,4)) END AS checkout_rate,
       CASE WHEN checkouts > 0 THEN CAST(sign(purchases) * ((2 * abs(CAST(purchases AS HUGEINT)) * 10000 + CAST(checkouts AS HUGEINT)) // (2 * CAST(checkouts AS HUGEINT))) / 10000 AS DECIMAL(10,4)) END AS purchase_rate,
       CASE WHEN sessions > 0 THEN CAST(sign(purchases) * ((2 * abs(CAST(purchases AS HUGEINT)) * 10000 + CAST(sessions AS HUGEINT)) // (2 * CAST(sessions AS HUGEINT))) / 10000 AS DECIMAL(10,4)) END AS session_to_purchase_rate
FROM (
    SELECT session_date, utm_source, device, count(*) AS sessions,
           count(*) FILTER (WHERE reached_product_view) AS product_views,
           count(*) FILTER (WHERE reached_add_to_cart) AS add_to_carts,
           count(*) FILTER (WHERE reached_checkout) AS checkouts,
           count(*) FILTER (WHERE reached_purchase) AS purchases
    FROM session_funnel GROUP BY 1, 2, 3)
