SELECT row_number() OVER (ORDER BY started_at DESC, run_id) AS row_no, run_id, source_name, status, rows_extracted,
       rows_written, started_at, finished_at, error_message,
       CAST(round((epoch_us(coalesce(finished_at, TIMESTAMPTZ '2025-06-18 03:00:00+00')) - epoch_us(started_at)) / 1e6)
           AS BIGINT) AS duration_seconds
FROM run_ledger
QUALIFY row_no <= 50
