-- Each category's root, depth and name path from root, NULL for categories in or leading into a cycle.
WITH RECURSIVE walk(category_id, node, parent, depth, path, seen, cycle) AS (
    SELECT category_id, category_id, parent_category_id, 0, category_name, [category_id], false FROM stg_categories
    UNION ALL
    SELECT w.category_id, p.category_id, p.parent_category_id, w.depth + 1, p.category_name || ' > ' || w.path,
           list_append(w.seen, p.category_id), list_contains(w.seen, p.category_id)
    FROM walk w JOIN stg_categories p ON p.category_id = w.parent
    WHERE NOT w.cycle),
ends AS (
    SELECT w.* FROM walk w
    WHERE w.cycle OR w.parent IS NULL OR NOT EXISTS (SELECT 1 FROM stg_categories c WHERE c.category_id = w.parent))
SELECT category_id,
       CASE WHEN NOT cycle THEN node END AS root_category_id,
       CASE WHEN NOT cycle THEN CAST(depth AS INTEGER) END AS depth,
       CASE WHEN NOT cycle THEN path END AS path
FROM ends
