SELECT source_name, last_run_at, last_watermark,
       coalesce(last_watermark, TIMESTAMPTZ '2025-03-20 03:00:00+00') AS next_from
FROM (SELECT DISTINCT source_name FROM run_log)
LEFT JOIN logged_watermarks USING (source_name)
