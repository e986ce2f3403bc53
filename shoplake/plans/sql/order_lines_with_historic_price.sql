-- Each order line with the catalog price valid when its order was placed.
SELECT i.order_item_id, i.product_id, o.order_ts, i.unit_price, h.unit_price AS catalog_unit_price,
       h.valid_from AS catalog_valid_from
FROM fct_order_items i
JOIN stg_orders o ON o.order_id = i.order_id
LEFT JOIN snapshot_products_history h
  ON h.product_id = i.product_id AND h.valid_from <= o.order_ts AND (h.valid_to IS NULL OR o.order_ts < h.valid_to)
