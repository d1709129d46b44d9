WITH counts(table_name, raw_rows, versions, keys, kept_rows) AS (
    SELECT 'stg_orders', count(*), count(DISTINCT r), count(DISTINCT order_id), (SELECT count(*) FROM stg_orders)
    FROM raw_orders r
    UNION ALL
    SELECT 'stg_order_items', count(*), count(DISTINCT r), count(DISTINCT item_id),
           (SELECT count(*) FROM stg_order_items)
    FROM raw_order_items r
    UNION ALL
    SELECT 'stg_products', count(*), count(DISTINCT r), count(DISTINCT product_id), (SELECT count(*) FROM stg_products)
    FROM raw_products r
    UNION ALL
    SELECT 'stg_inventory', count(*), count(DISTINCT r), count(DISTINCT [sku_id]), (SELECT count(*) FROM stg_inventory)
    FROM (SELECT * EXCLUDE (line_id) FROM raw_inventory) r
)
SELECT table_name, raw_rows, raw_rows - versions AS repeated_rows, versions - keys AS superseded_rows,
       keys - kept_rows AS invalid_rows, kept_rows
FROM counts
