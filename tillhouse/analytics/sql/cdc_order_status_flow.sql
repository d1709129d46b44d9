WITH stays AS (
    SELECT row_key, lsn, ts_ms, if(op = 'd', '(deleted)', coalesce(after_image ->> '$.status', '(none)')) AS state
    FROM feed_changes
    WHERE topic = 'cdc.orders' AND ts_ms IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY row_key ORDER BY lsn)
), moves AS (
    SELECT row_key, state AS from_status, lead(state) OVER history AS to_status,
           lead(ts_ms) OVER history - ts_ms AS wait
    FROM stays
    WINDOW history AS (PARTITION BY row_key ORDER BY lsn)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT row_key) AS order_count,
       avg(wait) AS avg_wait_ms, max(wait) AS max_wait_ms
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
