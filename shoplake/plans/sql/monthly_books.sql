-- Revenue, margin, payments and the amount still owed by month and currency.
WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS month, currency, count(*) AS n, sum(gross_amount) AS revenue,
           sum((SELECT sum(line_margin) FROM stg_order_items i WHERE i.order_id = o.order_id)) AS margin
    FROM stg_orders o WHERE is_completed GROUP BY 1, 2),
paid AS (
    SELECT date_trunc('month', coalesce(p.paid_at::DATE, DATE '2025-07-01'))::DATE AS month,
           coalesce(o.currency, 'unknown') AS currency, sum(amount) FILTER (p.is_captured) AS captured,
           sum(amount) FILTER (p.is_refunded) AS refunded
    FROM stg_payments p LEFT JOIN stg_orders o ON o.order_id = p.order_id
    WHERE p.is_captured OR p.is_refunded GROUP BY 1, 2),
books AS (
    SELECT coalesce(s.month, p.month) AS month, coalesce(s.currency, p.currency) AS currency, coalesce(n, 0) AS n,
           coalesce(revenue, 0) AS revenue, coalesce(margin, 0) AS margin, coalesce(captured, 0) AS captured,
           coalesce(refunded, 0) AS refunded
    FROM sold s FULL JOIN paid p ON p.month = s.month AND p.currency = s.currency)
SELECT *, sum(revenue - captured) OVER (PARTITION BY currency ORDER BY month) AS receivable_end FROM books
