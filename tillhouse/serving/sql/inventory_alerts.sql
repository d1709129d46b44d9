SELECT row_number() OVER (ORDER BY status_flag DESC, days_of_stock NULLS FIRST, sku_id NULLS FIRST) AS row_no,
       sku_id, product_name, product_id, warehouse_id, quantity_on_hand, reorder_point, days_of_stock, status_flag,
       avg_daily_units_sold
FROM mart_inventory_health
WHERE status_flag IN ('out_of_stock', 'low_stock')
