WITH counts AS (
    SELECT to_timestamp((floor(epoch(event_time) / 21600) - back) * 21600) AS window_start, product_id,
           count(*) FILTER (event_type = 'product_view') AS view_count,
           count(*) FILTER (event_type = 'add_to_cart') AS cart_count
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM distinct_events)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, cart_count DESC, product_id) AS row_no,
       product_id, view_count, cart_count
FROM counts
WHERE view_count > 0
QUALIFY row_no <= 10
