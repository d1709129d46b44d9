WITH gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM distinct_events
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase_complete') AS purchases
FROM (SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM gaps)
GROUP BY user_id, visit
