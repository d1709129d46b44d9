SELECT line_id, file_date, column_name, if(given IS NULL, 'not_null', 'type') AS check_name,
       left(given, 500) AS failure_case
FROM inventory_records,
LATERAL (VALUES
    ('sku_id', sku_id, false), ('product_id', product_id, false), ('warehouse_id', warehouse_id, false),
    ('quantity_on_hand', quantity_on_hand, true), ('reorder_point', reorder_point, true)
) field(column_name, given, is_number)
WHERE given IS NULL OR (is_number AND TRY_CAST(regexp_extract(given, '^[+-]?\d+$') AS INTEGER) IS NULL)
