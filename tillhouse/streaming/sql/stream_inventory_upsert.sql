SELECT sku_id, product_name, product_id, warehouse_id, greatest(coalesce(c.quantity_on_hand, 0), 0) AS quantity_on_hand,
       coalesce(reorder_point, 0) AS reorder_point, last_count_date, supplier_code,
       coalesce(c.quantity_on_hand < 0, false) AS had_negative_quantity, file_date
FROM (SELECT *, true AS in_file FROM inventory_counts UNION ALL BY NAME SELECT *, false AS in_file FROM raw_inventory) c
QUALIFY row_number() OVER (
    PARTITION BY sku_id ORDER BY last_count_date DESC NULLS LAST, file_date DESC, in_file DESC, line_id DESC
) = 1
