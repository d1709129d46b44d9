WITH changed AS (
    SELECT * FROM raw_orders WHERE updated_at > TIMESTAMPTZ '2025-03-20 03:00:00+00'
), taken AS (
    SELECT count(*) AS orders, max(updated_at) AS newest,
           (SELECT count(*) FROM raw_order_items WHERE order_id IN (SELECT order_id FROM changed)) AS items
    FROM changed
    WHERE customer_id IN (SELECT customer_id FROM raw_customers)
)
SELECT attempt, if(attempt = 1 AND orders > 0, 'failed', 'success') AS status,
       if(attempt = 2, orders, 0) AS rows_extracted, if(attempt = 2, orders, 0) AS rows_written,
       orders AS bronze_orders, if(attempt > 1 AND orders > 0, items, 0) AS bronze_items,
       if(attempt > 1, newest, NULL) AS stored_watermark
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM taken)
