WITH placed AS (
    SELECT *, count(*) OVER siblings AS skus,
           sum(greatest(quantity_on_hand - 3 * CAST(reorder_point AS BIGINT), 0)) OVER siblings AS spare
    FROM mart_inventory_health
    WINDOW siblings AS (PARTITION BY product_id)
)
SELECT supplier_code, sku_id, product_id, warehouse_id, quantity_on_hand,
       CAST(ceil(avg_daily_units_sold * 1400 / (skus * 100)) AS BIGINT) + reorder_point - quantity_on_hand
           AS units_needed,
       CAST(if(product_id IS NULL, 0, spare) AS BIGINT) AS spare_elsewhere
FROM placed
WHERE status_flag IN ('out_of_stock', 'low_stock') AND units_needed > 0
