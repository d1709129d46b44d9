SELECT * EXCLUDE (line_id, file_name, landed_at, verdict), 'events' AS _source, '2025-06-18' AS _run_date
FROM parsed_event_lines
WHERE verdict = 'good'
