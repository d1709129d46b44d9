SELECT source_name, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS partition_date,
       'bronze/' || source_name || strftime(partition_date, '/year=%Y/month=%m/day=%d') AS partition_path,
       count(*) AS rows_before, count(*) FILTER (landed_at >= TIMESTAMPTZ '2025-03-20 00:00:00+00') AS rows_after,
       partition_date < DATE '2025-03-20' AS expired
FROM (
    SELECT 'orders' AS source_name, ingested_at AS landed_at FROM raw_orders
    UNION ALL SELECT 'order_items', ingested_at FROM raw_order_items
    UNION ALL SELECT 'products', ingested_at FROM raw_products
    UNION ALL SELECT 'events', received_at FROM web_events
)
GROUP BY source_name, partition_date
