SELECT event_id, session_id, user_id, product_id, event_time AS added_at, props.quantity,
       EXISTS (
           SELECT 1 FROM web_events e
           WHERE e.session_id = cart.session_id AND e.event_type = 'checkout_start'
               AND e.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 60 MINUTE
       ) AS reached_checkout
FROM distinct_events cart
WHERE event_type = 'add_to_cart' AND NOT EXISTS (
    SELECT 1 FROM web_events e
    WHERE e.session_id = cart.session_id AND e.event_type = 'purchase_complete'
        AND e.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 60 MINUTE
)
