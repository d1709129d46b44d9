SELECT * FROM raw_orders
WHERE updated_at > coalesce(
    (SELECT last_watermark FROM logged_watermarks WHERE source_name = 'orders'), TIMESTAMPTZ '2025-03-20 03:00:00+00'
)
