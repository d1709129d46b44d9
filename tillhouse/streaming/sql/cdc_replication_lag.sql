WITH timed AS (
    SELECT *, CASE WHEN is_change AND op != 'r' THEN epoch_us(received_at) // 1000 - ts_ms END AS lag_ms
    FROM feed_messages
)
SELECT topic, to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start, count(*) AS messages,
       count(payload) FILTER (NOT is_change) AS unreadable, count(*) FILTER (lag_ms > 60000) AS slow,
       CAST(round(avg(lag_ms)) AS BIGINT) AS avg_lag_ms, max(lag_ms) AS max_lag_ms
FROM timed
GROUP BY topic, hour_start
