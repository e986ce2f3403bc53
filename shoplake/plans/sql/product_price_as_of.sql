-- Product versions valid at 2025-06-28 12:00.
SELECT product_id, sku, product_name, unit_price, unit_cost, valid_from, valid_to
FROM snapshot_products_history
WHERE valid_from <= TIMESTAMP '2025-06-28 12:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-06-28 12:00:00' < valid_to)
