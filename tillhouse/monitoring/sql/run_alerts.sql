WITH judged AS (
    SELECT *, max(started_at) FILTER (status = 'success') OVER (PARTITION BY source_name) AS last_success_at,
           CASE WHEN status = 'failed' THEN 'failing'
                WHEN status = 'running' AND started_at < TIMESTAMPTZ '2025-06-17 21:00:00+00' THEN 'stuck' END AS alert
    FROM run_ledger
)
SELECT source_name, alert, last_success_at, count(*) AS runs, min(started_at) AS since,
       first(left(error_message, 500) ORDER BY started_at DESC, run_id DESC) AS last_error
FROM judged
WHERE alert IS NOT NULL AND (last_success_at IS NULL OR started_at > last_success_at)
GROUP BY source_name, alert, last_success_at
