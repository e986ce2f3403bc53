-- Total captures over total attempts per payment method.
SELECT payment_method, attempts, captures, CAST(sign(captures) * ((2 * abs(CAST(captures AS HUGEINT)) * 10000 + CAST(attempts AS HUGEINT)) // (2 * CAST(attempts AS HUGEINT))) / 10000 AS DECIMAL(10,4)) AS capture_rate
FROM (SELECT payment_method, CAST(sum(attempt_count) AS BIGINT) AS attempts,
             CAST(sum(captured_count) AS BIGINT) AS captures FROM fct_payments_summary GROUP BY 1)
