-- Products that sold before but not in the last 180 days.
SELECT sku, product_name, last_sold_at FROM dim_products WHERE product_velocity = 'dead_inventory'
