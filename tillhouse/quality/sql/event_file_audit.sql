SELECT file_name, count(*) AS total_lines, count(*) FILTER (verdict = 'blank') AS blank_lines,
       count(*) FILTER (verdict = 'malformed') AS malformed_lines,
       count(*) FILTER (verdict = 'bad_time') AS bad_time_lines, count(*) FILTER (verdict = 'good') AS good_lines,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM parsed_event_lines
GROUP BY file_name
