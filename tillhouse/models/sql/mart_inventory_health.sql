WITH rates AS (
    SELECT product_id, round(sum(quantity) * 100 / count(DISTINCT order_date)) AS hundredths
    FROM sold_items
    WHERE order_date >= DATE '2025-05-19'
    GROUP BY product_id
)
SELECT i.* EXCLUDE (had_negative_quantity),
       CAST(coalesce(hundredths, 0) / 100 AS DECIMAL(22, 2)) AS avg_daily_units_sold,
       CAST(round(CAST(quantity_on_hand AS BIGINT) * 1000 / hundredths) / 10 AS DECIMAL(22, 1)) AS days_of_stock,
       CASE WHEN quantity_on_hand = 0 THEN 'out_of_stock'
            WHEN quantity_on_hand < reorder_point THEN 'low_stock'
            WHEN quantity_on_hand > 3 * CAST(reorder_point AS BIGINT) THEN 'overstock'
            ELSE 'healthy' END AS status_flag,
       had_negative_quantity
FROM stg_inventory i
LEFT JOIN rates USING (product_id)
