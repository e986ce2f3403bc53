-- Landed products and customers without an open history version.
SELECT 'products' AS history, product_id AS entity_id,
       (SELECT max(valid_to) FROM snapshot_products_history h WHERE h.product_id = p.product_id) AS last_valid_to
FROM (SELECT DISTINCT product_id FROM products) p
WHERE product_id NOT IN (SELECT product_id FROM snapshot_products_history WHERE valid_to IS NULL)
UNION ALL
SELECT 'customers', customer_id,
       (SELECT max(valid_to) FROM snapshot_customers_history h WHERE h.customer_id = c.customer_id)
FROM (SELECT DISTINCT customer_id FROM customers) c
WHERE customer_id NOT IN (SELECT customer_id FROM snapshot_customers_history WHERE valid_to IS NULL)
