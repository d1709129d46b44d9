SELECT row_number() OVER (ORDER BY hours_stale DESC, source_name) AS row_no, source_name, hours_stale,
       CASE WHEN hours_stale < 12 THEN 'green' WHEN hours_stale < 24 THEN 'amber' ELSE 'red' END AS band
FROM (
    SELECT source_name,
           CAST(round((epoch_us(TIMESTAMPTZ '2025-06-18 03:00:00+00') - epoch_us(last_watermark)) / 360e6) / 10
               AS DECIMAL(22, 1)) AS hours_stale
    FROM logged_watermarks
)
