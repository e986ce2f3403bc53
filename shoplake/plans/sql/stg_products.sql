-- Current products with unit margin and its share of price (0 unless the price is above 0).
SELECT product_id, sku, product_name, category_id, unit_price, unit_cost,
       CAST(unit_price - unit_cost AS DECIMAL(10,2)) AS unit_margin,
       CAST(CASE WHEN unit_price > 0 THEN
            sign(unit_price - unit_cost) * ((2 * abs(CAST((unit_price - unit_cost) * 100 AS HUGEINT)) * 10000
              + CAST(unit_price * 100 AS HUGEINT)) // (2 * CAST(unit_price * 100 AS HUGEINT))) / 10000
            ELSE 0 END AS DECIMAL(10,4)) AS margin_pct,
       is_active, created_at, updated_at
FROM products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at DESC) = 1
