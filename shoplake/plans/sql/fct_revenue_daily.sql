-- Completed orders by day and channel.
SELECT order_date, order_channel, orders_count, unique_customers, new_customer_orders, repeat_customer_orders,
       units_sold, gross_revenue, net_item_revenue, discounts, shipping, tax, gross_margin,
       CASE WHEN gross_revenue > 0 THEN CAST(sign(gross_margin) * ((2 * abs(CAST((gross_margin) * 100 AS HUGEINT)) * 10000 + CAST((gross_revenue) * 100 AS HUGEINT)) // (2 * CAST((gross_revenue) * 100 AS HUGEINT))) / 10000 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END
         AS margin_pct,
       CAST(sign(gross_revenue) * ((2 * abs(CAST(gross_revenue * 100 AS HUGEINT)) + orders_count)
            // (2 * orders_count)) / 100 AS DECIMAL(14,2)) AS average_order_value
FROM (
    SELECT order_date, order_channel, count(*) AS orders_count, count(DISTINCT customer_id) AS unique_customers,
           count(*) FILTER (WHERE customer_order_type = 'new') AS new_customer_orders,
           count(*) FILTER (WHERE customer_order_type = 'repeat') AS repeat_customer_orders,
           CAST(sum(items_quantity) AS BIGINT) AS units_sold,
           CAST(sum(gross_revenue) AS DECIMAL(14,2)) AS gross_revenue,
           CAST(sum(items_revenue) AS DECIMAL(14,2)) AS net_item_revenue,
           CAST(sum(discount_amount) AS DECIMAL(14,2)) AS discounts,
           CAST(sum(shipping_amount) AS DECIMAL(14,2)) AS shipping,
           CAST(sum(tax_amount) AS DECIMAL(14,2)) AS tax,
           CAST(sum(gross_margin) AS DECIMAL(14,2)) AS gross_margin
    FROM fct_orders WHERE is_completed GROUP BY order_date, order_channel)
