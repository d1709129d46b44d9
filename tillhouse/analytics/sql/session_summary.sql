WITH sessions AS (
    SELECT session_id, first(user_id ORDER BY event_time, event_id) FILTER (user_id IS NOT NULL) AS user_id,
           min(event_time) AS started_at, max(event_time) AS ended_at,
           first(page_url ORDER BY event_time, event_id) AS entry_url, count(*) AS event_count,
           count(DISTINCT product_id) FILTER (event_type = 'product_view') AS products_viewed,
           bool_or(event_type = 'purchase_complete') AS purchased,
           list(step ORDER BY event_time, step) FILTER (step IS NOT NULL) AS steps
    FROM (
        SELECT *, list_position(
            ['session_start', 'page_view', 'product_view', 'add_to_cart', 'checkout_start', 'purchase_complete'],
            event_type
        ) AS step
        FROM distinct_events
    )
    GROUP BY session_id
)
SELECT * EXCLUDE (purchased, steps),
       list_reduce(list_prepend(0, steps), lambda depth, step: if(step = depth + 1, step, depth)) AS funnel_depth,
       purchased
FROM sessions
