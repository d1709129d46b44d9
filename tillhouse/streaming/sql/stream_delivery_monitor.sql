SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, count(*) AS messages,
       count(DISTINCT event_id) AS event_count, messages - event_count AS redeliveries,
       count(DISTINCT event_id) FILTER (delay > 600e6) AS late_events,
       CAST(floor(max(delay) / 1000) AS BIGINT) AS max_delay_ms
FROM (SELECT *, epoch_us(received_at) - epoch_us(event_time) AS delay FROM web_events)
GROUP BY hour_start
