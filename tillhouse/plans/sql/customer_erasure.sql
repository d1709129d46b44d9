WITH erased AS (
    SELECT row_key AS customer_id, lsn FROM feed_changes
    WHERE topic = 'cdc.customers'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY lsn DESC) = 1 AND op = 'd'
), owners AS (
    SELECT message_id, row_key AS customer_id FROM feed_messages WHERE topic = 'cdc.customers' AND is_change
    UNION
    SELECT message_id, CASE WHEN json_valid(message_key) THEN message_key ->> '$.customer_id' END
    FROM change_feed WHERE topic = 'cdc.customers'
)
SELECT customer_id, lsn,
       (SELECT count(*) FROM owners m WHERE m.customer_id = e.customer_id) AS messages_removed,
       (SELECT count(*) FROM cdc_customer_history h WHERE h.customer_id = e.customer_id) AS versions_removed,
       (SELECT count(*) FROM cdc_apply_orders o WHERE o.customer_id = e.customer_id) AS orders_unlinked,
       (SELECT coalesce(sum(total_amount), 0) FROM cdc_apply_orders o WHERE o.customer_id = e.customer_id) AS amount_kept
FROM erased e
