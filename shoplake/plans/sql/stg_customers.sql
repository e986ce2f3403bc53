-- Current customers, cleaned: e-mail trimmed and lower-cased, names and city title-cased.
SELECT customer_id, lower(trim(email)) AS email,
       array_to_string(list_transform(regexp_extract_all(first_name, '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS first_name,
       array_to_string(list_transform(regexp_extract_all(last_name, '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS last_name,
       upper(country) AS country_code,
       array_to_string(list_transform(regexp_extract_all(city, '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS city,
       signup_ts, CAST(signup_ts AS DATE) AS signup_date,
       coalesce(marketing_channel, 'unknown') AS acquisition_channel, is_active, _ingested_at
FROM customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC) = 1
