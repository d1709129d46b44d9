SELECT status_filter,
       row_number() OVER (PARTITION BY status_filter ORDER BY days_of_stock NULLS FIRST, sku_id NULLS FIRST) AS row_no,
       sku_id, product_name, product_id, warehouse_id, quantity_on_hand, reorder_point, days_of_stock, status_flag,
       avg_daily_units_sold
FROM (
    SELECT 'all' AS status_filter, * FROM mart_inventory_health
    UNION ALL SELECT status_flag, * FROM mart_inventory_health
)
QUALIFY row_no <= 100
