-- A run's watermark is the greatest update time that it could see, or the starting one.
WITH known AS (
    SELECT * FROM raw_orders WHERE customer_id IN (SELECT customer_id FROM raw_customers)
), schedule AS (
    SELECT DATE '2025-06-12' + CAST(day AS INTEGER) AS run_date,
           TIMESTAMPTZ '2025-06-12 03:00:00+00' + to_hours(24 * day) AS run_at,
           TIMESTAMPTZ '2025-03-14 03:00:00+00' AS first_watermark
    FROM range(7) days(day)
), ends AS (
    SELECT *, greatest(first_watermark, (SELECT max(updated_at) FROM known WHERE ingested_at <= run_at)) AS watermark_to
    FROM schedule
), runs AS (
    SELECT *, coalesce(lag(watermark_to) OVER (ORDER BY run_at), first_watermark) AS watermark_from,
           lag(run_at) OVER (ORDER BY run_at) AS previous_run_at
    FROM ends
)
SELECT run_date, watermark_from, watermark_to,
       (SELECT count(*) FROM known WHERE ingested_at <= run_at AND updated_at > watermark_from) AS orders_extracted,
       (
           SELECT count(*) FROM raw_order_items i
           WHERE i.ingested_at <= run_at AND watermark_to > watermark_from AND i.order_id IN (
               SELECT o.order_id FROM raw_orders o WHERE o.ingested_at <= run_at AND o.updated_at > watermark_from
           )
       ) AS items_extracted,
       (
           SELECT count(*) FROM known
           WHERE ingested_at > previous_run_at AND ingested_at <= run_at
               AND (updated_at IS NULL OR updated_at <= watermark_from)
       ) AS orders_missed
FROM runs
