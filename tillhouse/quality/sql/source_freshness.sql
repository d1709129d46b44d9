WITH newest(source_name, max_loaded_at) AS (
    SELECT 'orders', max(updated_at) FROM raw_orders
    UNION ALL SELECT 'order_items', max(created_at) FROM raw_order_items
    UNION ALL SELECT 'customers', max(created_at) FROM raw_customers
    UNION ALL SELECT 'products', max(created_at) FROM raw_products
    UNION ALL SELECT 'inventory', CAST(max(last_count_date) AS TIMESTAMP) AT TIME ZONE 'UTC' FROM raw_inventory
)
SELECT source_name, max_loaded_at, CAST(round(micros / 360e6) / 10 AS DECIMAL(22, 1)) AS age_hours,
       CASE WHEN source_name <> 'orders' THEN 'unchecked'
            WHEN micros IS NULL OR micros > 25 * 3600e6 THEN 'error'
            WHEN micros > 12 * 3600e6 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT *, epoch_us(TIMESTAMPTZ '2025-06-18 03:00:00+00') - epoch_us(max_loaded_at) AS micros FROM newest)
