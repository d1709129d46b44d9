WITH runs(run_date, landed_by) AS (
    VALUES (DATE '2025-06-17', TIMESTAMPTZ '2025-06-17 03:00:00+00'), (DATE '2025-06-18', TIMESTAMPTZ 'infinity')
), bronze AS (
    SELECT event_id, session_id, event_type, event_time, landed_at FROM parsed_event_lines WHERE verdict = 'good'
    UNION ALL
    SELECT event_id, session_id, event_type, event_time, TIMESTAMPTZ '-infinity' FROM web_events
), silver AS (
    SELECT * FROM bronze JOIN runs ON landed_at <= landed_by
    WHERE event_id IS NOT NULL AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, event_id ORDER BY event_time, session_id, event_type NULLS LAST) = 1
), visits AS (
    SELECT run_date, CAST(min(event_time) AT TIME ZONE 'UTC' AS DATE) AS date, list(DISTINCT event_type) AS steps,
           count(*) AS events
    FROM silver
    GROUP BY run_date, session_id
)
SELECT run_date, date, count(*) AS sessions,
       count(*) FILTER ('page_view' IN steps) AS page_views,
       count(*) FILTER ('product_view' IN steps) AS product_views,
       count(*) FILTER ('add_to_cart' IN steps) AS add_to_carts,
       count(*) FILTER ('checkout_start' IN steps) AS checkouts,
       count(*) FILTER ('purchase_complete' IN steps) AS purchases,
       CAST(round(purchases * 10000 / sessions) / 100 AS DECIMAL(22, 2)) AS cvr_pct,
       CAST(round(add_to_carts * 10000 / nullif(product_views, 0)) / 100 AS DECIMAL(22, 2)) AS cart_rate_pct,
       CAST(sum(events) AS BIGINT) AS event_count
FROM visits
GROUP BY run_date, date
