SELECT * EXCLUDE (line_id, file_date), 'inventory' AS _source, '2025-06-18' AS _run_date
FROM inventory_counts
WHERE file_date = DATE '2025-06-18'
