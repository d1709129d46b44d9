SELECT order_id,
       CASE WHEN o.order_id IS NULL THEN 'inserted'
            WHEN n.order_id IS NULL THEN 'deleted'
            WHEN o IS DISTINCT FROM n THEN 'updated'
            ELSE 'unchanged' END AS change_type,
       n.status, n.total_amount, n.order_date, n.updated_at
FROM orders_at_last_load o
FULL JOIN stg_orders n USING (order_id)
