-- Customer history from all extracts at once: versions open at a presence streak's first extract or when a
-- tracked column differs from the previous extract, and close at the next version or at the first extract
-- lacking the customer.
WITH ex AS (SELECT DISTINCT * FROM customer_snapshots),
dates AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev_date,
           lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM customer_snapshots)),
r AS (
    SELECT ex.*, d.prev_date, d.next_date,
           lag(ex.extract_date) OVER (PARTITION BY ex.customer_id ORDER BY ex.extract_date) AS prev_present
    FROM ex JOIN dates d ON d.extract_date = ex.extract_date),
s AS (
    SELECT *, sum(CASE WHEN prev_present IS NULL OR prev_present <> prev_date THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY extract_date) AS streak
    FROM r),
ends AS (
    SELECT s.customer_id, s.streak, d.next_date AS closed_on
    FROM (SELECT customer_id, streak, max(extract_date) AS last_date FROM s GROUP BY 1, 2) s
    JOIN dates d ON d.extract_date = s.last_date),
o AS (
    SELECT *,
           row_number() OVER w = 1
           OR email IS DISTINCT FROM lag(email) OVER w
           OR first_name IS DISTINCT FROM lag(first_name) OVER w
           OR last_name IS DISTINCT FROM lag(last_name) OVER w
           OR country IS DISTINCT FROM lag(country) OVER w
           OR city IS DISTINCT FROM lag(city) OVER w
           OR marketing_channel IS DISTINCT FROM lag(marketing_channel) OVER w
           OR is_active IS DISTINCT FROM lag(is_active) OVER w AS opens
    FROM s
    WINDOW w AS (PARTITION BY customer_id, streak ORDER BY extract_date)),
v AS (SELECT * FROM o WHERE opens)
SELECT v.customer_id, v.email, v.first_name, v.last_name, v.country, v.city, v.signup_ts, v.marketing_channel,
       v.is_active, CAST(v.extract_date AS TIMESTAMP) AS valid_from,
       coalesce(lead(CAST(v.extract_date AS TIMESTAMP)) OVER (PARTITION BY v.customer_id, v.streak
                                                              ORDER BY v.extract_date),
                CAST(e.closed_on AS TIMESTAMP)) AS valid_to
FROM v JOIN ends e ON e.customer_id = v.customer_id AND e.streak = v.streak
