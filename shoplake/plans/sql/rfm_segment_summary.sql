-- Customers and mean monetary value per RFM segment.
SELECT rfm_segment, customers,
       CAST(sign(total) * ((2 * abs(CAST(total * 100 AS HUGEINT)) + customers) // (2 * customers)) / 100
            AS DECIMAL(22,2)) AS avg_ltv
FROM (SELECT rfm_segment, count(*) AS customers, sum(monetary) AS total FROM dim_customers_rfm GROUP BY 1)
