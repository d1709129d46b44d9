WITH written(layer, table_name, row_count) AS (
    SELECT 'bronze', 'orders', count(*) FROM extract_orders
    UNION ALL SELECT 'bronze', 'order_items', count(*) FROM extract_order_items
    UNION ALL SELECT 'bronze', 'products', count(*) FROM extract_products
    UNION ALL SELECT 'bronze', 'inventory', count(*) FROM extract_inventory
    UNION ALL SELECT 'silver', 'stg_orders', count(*) FROM stg_orders
    UNION ALL SELECT 'silver', 'stg_order_items', count(*) FROM stg_order_items
    UNION ALL SELECT 'silver', 'stg_products', count(*) FROM stg_products
    UNION ALL SELECT 'silver', 'stg_inventory', count(*) FROM stg_inventory
    UNION ALL SELECT 'gold', 'mart_daily_revenue', count(*) FROM mart_daily_revenue
    UNION ALL SELECT 'gold', 'mart_category_performance', count(*) FROM mart_category_performance
    UNION ALL SELECT 'gold', 'mart_inventory_health', count(*) FROM mart_inventory_health
    UNION ALL SELECT 'gold', 'mart_top_products', count(*) FROM mart_top_products
), tests AS (
    SELECT * FROM source_tests UNION ALL SELECT * FROM silver_tests UNION ALL SELECT * FROM gold_tests
)
SELECT layer, table_name, row_count, count(*) AS tests_run, count(*) FILTER (check_result = 'fail') AS tests_failed
FROM written
JOIN tests USING (table_name)
GROUP BY layer, table_name, row_count
