SELECT sku_id, product_name, product_id, warehouse_id, greatest(coalesce(r.quantity_on_hand, 0), 0) AS quantity_on_hand,
       coalesce(reorder_point, 0) AS reorder_point, last_count_date, supplier_code,
       coalesce(r.quantity_on_hand < 0, false) AS had_negative_quantity
FROM raw_inventory r
QUALIFY row_number() OVER (
    PARTITION BY sku_id ORDER BY last_count_date DESC NULLS LAST, file_date DESC, line_id DESC
) = 1
