SELECT order_id, count(item_id) AS item_count, coalesce(sum(line_total), 0) AS items_total,
       subtotal - items_total AS subtotal_diff,
       tax_amount - round((subtotal - discount_amount) * 0.08, 2) AS tax_diff,
       total_amount - (subtotal - discount_amount + tax_amount + shipping_amount) AS total_diff
FROM stg_orders
LEFT JOIN stg_order_items USING (order_id)
GROUP BY order_id, subtotal, discount_amount, tax_amount, shipping_amount, total_amount
HAVING item_count = 0 OR subtotal_diff <> 0 OR tax_diff <> 0 OR total_diff <> 0
