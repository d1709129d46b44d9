SELECT row_number() OVER (ORDER BY checked_at DESC, result_id) AS row_no, result_id, checked_at, check_name, table_name,
       column_name, check_result, failing_rows
FROM quality_results
WHERE checked_at > TIMESTAMPTZ '2025-06-17 03:00:00+00'
QUALIFY row_no <= 50
