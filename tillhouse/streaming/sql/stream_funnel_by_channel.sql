WITH visits AS (
    SELECT first(event_date ORDER BY event_time, event_id) AS date,
           first(coalesce(props.traffic_source, 'unknown') ORDER BY event_time, event_id) AS traffic_source,
           first(coalesce(props.device_type, 'unknown') ORDER BY event_time, event_id) AS device_type,
           list(DISTINCT event_type) AS steps,
           sum(props.order_value) FILTER (event_type = 'purchase_complete') AS spent
    FROM distinct_events
    GROUP BY session_id
)
SELECT date, traffic_source, device_type, count(*) AS sessions,
       count(*) FILTER ('product_view' IN steps) AS product_views,
       count(*) FILTER ('add_to_cart' IN steps) AS add_to_carts,
       count(*) FILTER ('checkout_start' IN steps) AS checkouts,
       count(*) FILTER ('purchase_complete' IN steps) AS purchases, coalesce(sum(spent), 0) AS revenue,
       CAST(round(purchases * 10000 / sessions) / 100 AS DECIMAL(22, 2)) AS cvr_pct
FROM visits
GROUP BY date, traffic_source, device_type
