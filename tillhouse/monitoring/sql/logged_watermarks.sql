SELECT source_name, logged_at AS last_run_at, new_watermark AS last_watermark
FROM run_log
WHERE entry_type = 'watermark' AND new_watermark IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY logged_at DESC, log_id DESC) = 1
