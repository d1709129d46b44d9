WITH starts AS (
    SELECT * FROM run_log WHERE entry_type = 'start'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at, log_id) = 1
), endings AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, log_id DESC) AS from_last,
           row_number() OVER (PARTITION BY run_id, entry_type ORDER BY logged_at DESC, log_id DESC) AS from_last_of_type
    FROM run_log
    WHERE entry_type IN ('complete', 'fail')
)
SELECT s.run_id, s.source_name, s.run_date, s.logged_at AS started_at, e.logged_at AS finished_at,
       CASE e.entry_type WHEN 'complete' THEN 'success' WHEN 'fail' THEN 'failed' ELSE 'running' END AS status,
       if(c.run_id IS NULL, 0, c.rows_extracted) AS rows_extracted,
       if(c.run_id IS NULL, 0, c.rows_written) AS rows_written,
       left(f.error_message, 2000) AS error_message
FROM starts s
LEFT JOIN endings e ON e.run_id = s.run_id AND e.from_last = 1
LEFT JOIN endings c ON c.run_id = s.run_id AND c.entry_type = 'complete' AND c.from_last_of_type = 1
LEFT JOIN endings f ON f.run_id = s.run_id AND f.entry_type = 'fail' AND f.from_last_of_type = 1
