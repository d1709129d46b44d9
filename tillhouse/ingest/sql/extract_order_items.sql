SELECT * EXCLUDE (ingested_at), 'order_items' AS _source, '2025-06-18' AS _run_date
FROM raw_order_items
WHERE order_id IN (SELECT order_id FROM changed_orders) AND EXISTS (SELECT 1 FROM extract_orders)
