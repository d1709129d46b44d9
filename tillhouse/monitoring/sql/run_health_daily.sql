SELECT source_name, run_date, count(*) AS runs, count(*) FILTER (status = 'success') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'running') AS still_running,
       CAST(sum(coalesce(rows_written, 0)) AS BIGINT) AS rows_written,
       CAST(sum(failures) AS BIGINT) AS quality_failures, count(*) FILTER (failures > 0) AS runs_with_failures
FROM (
    SELECT *, (SELECT count(*) FROM quality_results q WHERE q.run_id = r.run_id AND check_result = 'fail') AS failures
    FROM run_ledger r
)
GROUP BY source_name, run_date
