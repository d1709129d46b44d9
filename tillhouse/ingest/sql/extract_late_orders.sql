SELECT o.*, c.email AS customer_email, c.segment AS customer_segment, 'orders' AS _source, '2025-06-18' AS _run_date
FROM raw_orders o
JOIN raw_customers c USING (customer_id)
WHERE EXISTS (
    SELECT 1 FROM logged_watermarks w
    WHERE w.source_name = 'orders' AND o.ingested_at > w.last_run_at
      AND (o.updated_at IS NULL OR o.updated_at <= w.last_watermark)
)
