SELECT source_name, last_run_at, last_watermark, CAST(round(idle / 360e6) / 10 AS DECIMAL(22, 1)) AS hours_since_update,
       CASE WHEN idle < 12 * 3600e6 THEN 'green' WHEN idle < 25 * 3600e6 THEN 'amber' ELSE 'red' END AS status
FROM (SELECT *, epoch_us(TIMESTAMPTZ '2025-06-18 03:00:00+00') - epoch_us(last_run_at) AS idle FROM logged_watermarks)
