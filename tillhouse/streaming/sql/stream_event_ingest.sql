SELECT * EXCLUDE (line_id, file_name, landed_at, verdict), CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       line_id
FROM parsed_event_lines
WHERE verdict = 'good' AND event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, line_id) = 1
