-- Product history from all extracts at once: versions open at a presence streak's first extract or
-- at a strictly later updated_at, and close at the next version or at the first extract lacking the product.
-- They start at updated_at, or at the extract's date if the product's history already reaches that far.
WITH RECURSIVE ex AS (SELECT DISTINCT * FROM product_snapshots),
dates AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev_date,
           lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM product_snapshots)),
r AS (
    SELECT ex.*, d.prev_date, d.next_date,
           lag(ex.extract_date) OVER (PARTITION BY ex.product_id ORDER BY ex.extract_date) AS prev_present
    FROM ex JOIN dates d ON d.extract_date = ex.extract_date),
s AS (
    SELECT *, sum(CASE WHEN prev_present IS NULL OR prev_present <> prev_date THEN 1 ELSE 0 END)
                OVER (PARTITION BY product_id ORDER BY extract_date) AS streak
    FROM r),
ends AS (
    SELECT s.product_id, s.streak, d.next_date AS closed_on
    FROM (SELECT product_id, streak, max(extract_date) AS last_date FROM s GROUP BY 1, 2) s
    JOIN dates d ON d.extract_date = s.last_date),
o AS (
    SELECT *, max(updated_at) OVER (PARTITION BY product_id, streak ORDER BY extract_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM s),
v AS (
    SELECT o.*, e.closed_on, row_number() OVER (PARTITION BY o.product_id ORDER BY o.extract_date) AS n,
           lead(o.extract_date) OVER (PARTITION BY o.product_id, o.streak ORDER BY o.extract_date) IS NULL AS ends_streak
    FROM o JOIN ends e ON e.product_id = o.product_id AND e.streak = o.streak
    WHERE prev_max IS NULL OR updated_at > prev_max),
f AS (
    SELECT product_id, n, updated_at AS valid_from,
           greatest(updated_at, CASE WHEN ends_streak THEN CAST(closed_on AS TIMESTAMP) END) AS latest
    FROM v WHERE n = 1
    UNION ALL
    SELECT product_id, n, valid_from, greatest(latest, valid_from, ended)
    FROM (SELECT v.product_id, v.n, f.latest, CASE WHEN ends_streak THEN CAST(closed_on AS TIMESTAMP) END AS ended,
                 CASE WHEN v.updated_at <= f.latest THEN CAST(v.extract_date AS TIMESTAMP) ELSE v.updated_at END AS valid_from
          FROM f JOIN v ON v.product_id = f.product_id AND v.n = f.n + 1))
SELECT v.product_id, v.sku, v.product_name, v.category_id, v.unit_price, v.unit_cost, v.is_active, v.updated_at,
       f.valid_from,
       coalesce(lead(f.valid_from) OVER (PARTITION BY v.product_id, v.streak ORDER BY v.extract_date),
                CAST(v.closed_on AS TIMESTAMP)) AS valid_to
FROM v JOIN f ON f.product_id = v.product_id AND f.n = v.n
