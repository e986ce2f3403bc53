-- Payments by day and method; payments without a payment time are dated 2025-07-01.
SELECT payment_date, payment_method, attempt_count, captured_count, failed_count, refunded_count,
       captured_amount, refunded_amount, CAST(sign(captured_count) * ((2 * abs(CAST(captured_count AS HUGEINT)) * 10000 + CAST(attempt_count AS HUGEINT)) // (2 * CAST(attempt_count AS HUGEINT))) / 10000 AS DECIMAL(10,4)) AS capture_rate
FROM (
    SELECT coalesce(CAST(paid_at AS DATE), DATE '2025-07-01') AS payment_date, payment_method,
           count(*) AS attempt_count, count(*) FILTER (WHERE is_captured) AS captured_count,
           count(*) FILTER (WHERE is_failed) AS failed_count, count(*) FILTER (WHERE is_refunded) AS refunded_count,
           CAST(coalesce(sum(amount) FILTER (WHERE is_captured), 0) AS DECIMAL(22,2)) AS captured_amount,
           CAST(coalesce(sum(amount) FILTER (WHERE is_refunded), 0) AS DECIMAL(22,2)) AS refunded_amount
    FROM stg_payments GROUP BY 1, 2)
