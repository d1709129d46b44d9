WITH dates AS (
    SELECT DISTINCT file_date AS as_of_date FROM raw_inventory
), stock AS (
    SELECT as_of_date, product_id, warehouse_id, CAST(greatest(coalesce(quantity_on_hand, 0), 0) AS BIGINT) AS quantity,
           CAST(coalesce(reorder_point, 0) AS BIGINT) AS reorder_at
    FROM dates
    JOIN raw_inventory ON file_date <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, sku_id ORDER BY last_count_date DESC NULLS LAST, file_date DESC, line_id DESC
    ) = 1
), rates AS (
    SELECT as_of_date, product_id, round(sum(quantity) * 100 / count(DISTINCT order_date)) AS hundredths
    FROM dates
    JOIN sold_items ON order_date BETWEEN as_of_date - 30 AND as_of_date
    GROUP BY ALL
)
SELECT as_of_date, warehouse_id, count(*) AS sku_count, CAST(sum(quantity) AS BIGINT) AS units_on_hand,
       count(*) FILTER (quantity = 0) AS out_of_stock,
       count(*) FILTER (quantity > 0 AND quantity < reorder_at) AS low_stock,
       count(*) FILTER (quantity > 0 AND quantity BETWEEN reorder_at AND 3 * reorder_at) AS healthy,
       count(*) FILTER (quantity > 0 AND quantity > 3 * reorder_at) AS overstock,
       CAST(min(round(quantity * 1000 / hundredths)) FILTER (quantity > 0) / 10 AS DECIMAL(22, 1)) AS min_days_of_stock
FROM stock
LEFT JOIN rates USING (as_of_date, product_id)
GROUP BY as_of_date, warehouse_id
