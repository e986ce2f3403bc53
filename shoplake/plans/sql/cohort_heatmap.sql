-- Active customers per cohort month at month offsets 0 to 12.
SELECT cohort_month,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 0) AS BIGINT) AS m0,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 1) AS BIGINT) AS m1,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 2) AS BIGINT) AS m2,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 3) AS BIGINT) AS m3,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 4) AS BIGINT) AS m4,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 5) AS BIGINT) AS m5,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 6) AS BIGINT) AS m6,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 7) AS BIGINT) AS m7,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 8) AS BIGINT) AS m8,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 9) AS BIGINT) AS m9,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 10) AS BIGINT) AS m10,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 11) AS BIGINT) AS m11,
       CAST(sum(active_customers) FILTER (WHERE months_since_first_order = 12) AS BIGINT) AS m12
FROM fct_customer_cohorts GROUP BY cohort_month
