-- Current categories with title-cased names.
SELECT category_id, array_to_string(list_transform(regexp_extract_all(category_name, '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS category_name, parent_id AS parent_category_id
FROM categories
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY _ingested_at DESC) = 1
