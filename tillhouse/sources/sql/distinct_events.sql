SELECT DISTINCT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM web_events
