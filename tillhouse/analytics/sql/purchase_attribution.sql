WITH sourced AS (
    SELECT *, coalesce(props.traffic_source, 'unknown') AS source FROM distinct_events
), credited AS (
    SELECT coalesce(p.props.order_value, 0) AS amount,
           coalesce(first(t.source ORDER BY t.event_time, t.event_id), p.source) AS first_source,
           coalesce(last(t.source ORDER BY t.event_time, t.event_id), p.source) AS last_source
    FROM (SELECT * FROM sourced WHERE event_type = 'purchase_complete') p
    LEFT JOIN (SELECT * FROM sourced WHERE event_type = 'session_start') t
        ON t.user_id = p.user_id AND t.event_time BETWEEN p.event_time - INTERVAL 168 HOUR AND p.event_time
    GROUP BY p.event_id, p.source, amount
)
SELECT traffic_source, count(*) FILTER (is_first) AS first_touch_purchases,
       coalesce(sum(amount) FILTER (is_first), 0) AS first_touch_revenue,
       count(*) FILTER (NOT is_first) AS last_touch_purchases,
       coalesce(sum(amount) FILTER (NOT is_first), 0) AS last_touch_revenue
FROM (
    SELECT amount, unnest([first_source, last_source]) AS traffic_source, unnest([true, false]) AS is_first
    FROM credited
)
GROUP BY traffic_source
