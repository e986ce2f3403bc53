-- Distinct rate rows with a code and a non-negative rate.
SELECT DISTINCT currency_code, rate, rate_date FROM currency_rates
WHERE currency_code IS NOT NULL AND rate IS NOT NULL AND rate >= 0
