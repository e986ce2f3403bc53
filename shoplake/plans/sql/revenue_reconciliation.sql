-- Completed-order revenue of four marts against the order fact's total.
WITH ref AS (SELECT CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(22,2)) AS r FROM fct_orders WHERE is_completed),
marts AS (
    SELECT 'fct_revenue_daily' AS mart, coalesce(sum(gross_revenue), 0) AS t FROM fct_revenue_daily
    UNION ALL SELECT 'fct_customer_cohorts', coalesce(sum(cohort_revenue), 0) FROM fct_customer_cohorts
    UNION ALL SELECT 'fct_channel_attribution', coalesce(sum(attributed_revenue), 0) FROM fct_channel_attribution
    UNION ALL SELECT 'dim_customers', coalesce(sum(lifetime_revenue), 0) FROM dim_customers)
SELECT mart, CAST(t AS DECIMAL(22,2)) AS total_revenue, r AS reference_revenue,
       CAST(t - r AS DECIMAL(22,2)) AS difference
FROM marts, ref
