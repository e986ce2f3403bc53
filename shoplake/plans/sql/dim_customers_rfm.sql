-- RFM quintiles and segment per purchasing customer (sorts: recency_days ASC, frequency DESC, monetary DESC; ties by customer_id).
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal'
            WHEN r_score >= 4 THEN 'Recent'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 AND m_score >= 4 THEN 'Cannot Lose Them'
            WHEN r_score <= 2 THEN 'Hibernating'
            ELSE 'Needs Attention' END AS rfm_segment
FROM (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY recency_days ASC, customer_id ASC) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency DESC, customer_id ASC) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY monetary DESC, customer_id ASC) AS INTEGER) AS m_score
    FROM (
        SELECT customer_id, CAST(datediff('day', CAST(last_order_ts AS DATE), DATE '2025-07-01') AS INTEGER)
                 AS recency_days,
               lifetime_orders AS frequency, lifetime_revenue AS monetary
        FROM dim_customers WHERE lifetime_orders > 0))
