-- Customers and total and mean lifetime revenue per acquisition channel.
SELECT acquisition_channel, customers, total_ltv,
       CAST(sign(total_ltv) * ((2 * abs(CAST(total_ltv * 100 AS HUGEINT)) + customers) // (2 * customers)) / 100
            AS DECIMAL(22,2)) AS avg_ltv
FROM (SELECT acquisition_channel, count(*) AS customers, CAST(sum(lifetime_revenue) AS DECIMAL(22,2)) AS total_ltv
      FROM dim_customers GROUP BY 1)
