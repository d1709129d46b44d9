-- Lines with eight fields, unquoted, an empty field being null.
SELECT line_id, file_date, fields[1] AS sku_id, fields[2] AS product_name, fields[3] AS product_id,
       fields[4] AS warehouse_id, fields[5] AS quantity_on_hand, fields[6] AS reorder_point,
       fields[7] AS last_count_date, fields[8] AS supplier_code
FROM (
    SELECT line_id, file_date,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           ) AS fields
    FROM inventory_lines
)
WHERE len(fields) = 8 AND fields[1] IS DISTINCT FROM 'sku_id'
