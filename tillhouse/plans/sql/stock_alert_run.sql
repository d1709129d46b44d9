WITH rates AS (
    SELECT product_id, round(sum(quantity) * 100 / count(DISTINCT order_date)) AS hundredths
    FROM sold_items
    WHERE order_date >= DATE '2025-05-19'
    GROUP BY product_id
), compared AS (
    SELECT i.*, o.status_flag AS old_status,
           CAST(coalesce(hundredths, 0) / 100 AS DECIMAL(22, 2)) AS rate,
           CAST(round(CAST(i.quantity_on_hand AS BIGINT) * 1000 / hundredths) / 10 AS DECIMAL(22, 1)) AS days,
           CASE WHEN i.quantity_on_hand = 0 THEN 'out_of_stock'
                WHEN i.quantity_on_hand < i.reorder_point THEN 'low_stock'
                WHEN i.quantity_on_hand > 3 * CAST(i.reorder_point AS BIGINT) THEN 'overstock'
                ELSE 'healthy' END AS new_status,
           coalesce(old_status IN ('out_of_stock', 'low_stock'), false) AS alerted,
           new_status IN ('out_of_stock', 'low_stock') AS alerts
    FROM stream_inventory_upsert i
    LEFT JOIN rates r ON r.product_id = i.product_id
    LEFT JOIN mart_inventory_health o ON o.sku_id IS NOT DISTINCT FROM i.sku_id
)
SELECT sku_id, CASE WHEN NOT alerted THEN 'raised' WHEN NOT alerts THEN 'cleared' ELSE 'standing' END AS alert_change,
       CASE WHEN alerts THEN row_number() OVER (
           PARTITION BY alerts ORDER BY new_status DESC, days NULLS FIRST, sku_id NULLS FIRST
       ) END AS row_no,
       old_status, new_status AS status_flag, product_name, product_id, warehouse_id, quantity_on_hand, reorder_point,
       last_count_date, rate AS avg_daily_units_sold, days AS days_of_stock
FROM compared
WHERE alerted OR alerts
