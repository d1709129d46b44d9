WITH newest AS (
    SELECT * FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS FIRST, ingested_at DESC) = 1
)
SELECT event_id, session_id, event_time, props.order_id, props.order_value, status, total_amount,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN created_at IS NULL OR abs(epoch_us(created_at) - epoch_us(event_time)) > 3600e6 THEN 'time_mismatch'
            WHEN props.order_value IS NULL OR props.order_value IS DISTINCT FROM total_amount THEN 'amount_mismatch'
            ELSE 'matched' END AS outcome
FROM distinct_events
LEFT JOIN newest o ON o.order_id = props.order_id
WHERE event_type = 'purchase_complete'
