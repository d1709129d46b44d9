SELECT i.*, o.customer_id, o.order_date, o.created_at AS ordered_at
FROM stg_order_items i
JOIN stg_orders o USING (order_id)
WHERE NOT o.is_cancelled
