-- Products with their parent category name (the category itself when it has no known parent).
SELECT p.product_id, p.sku, p.product_name,
       CASE WHEN c.category_id IS NOT NULL THEN coalesce(pc.category_name, c.category_name) END
         AS parent_category_name
FROM stg_products p
LEFT JOIN stg_categories c ON c.category_id = p.category_id
LEFT JOIN stg_categories pc ON pc.category_id = c.parent_category_id
