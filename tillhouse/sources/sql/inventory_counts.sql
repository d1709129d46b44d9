SELECT * REPLACE (
    TRY_CAST(regexp_extract(quantity_on_hand, '^[+-]?\d+$') AS INTEGER) AS quantity_on_hand,
    TRY_CAST(regexp_extract(reorder_point, '^[+-]?\d+$') AS INTEGER) AS reorder_point,
    TRY_CAST(regexp_extract(last_count_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS last_count_date
)
FROM inventory_records
