WITH dangling(table_name, column_name, row_key, missing_value, landed) AS (
    SELECT 'stg_order_items', 'order_id', item_id, order_id, order_id IN (SELECT order_id FROM raw_orders)
    FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'stg_order_items', 'product_id', item_id, product_id, product_id IN (SELECT product_id FROM raw_products)
    FROM stg_order_items ANTI JOIN stg_products USING (product_id)
    UNION ALL
    SELECT 'stg_inventory', 'product_id', sku_id, product_id, product_id IN (SELECT product_id FROM raw_products)
    FROM stg_inventory ANTI JOIN stg_products USING (product_id)
    UNION ALL
    SELECT 'stg_orders', 'customer_id', order_id, customer_id, false
    FROM stg_orders ANTI JOIN raw_customers USING (customer_id)
)
SELECT * EXCLUDE (landed), if(landed, 'filtered', 'never_landed') AS reason
FROM dangling
WHERE missing_value IS NOT NULL
