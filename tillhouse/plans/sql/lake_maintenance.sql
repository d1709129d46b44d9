WITH passes(as_of_date, seen_before, seen_by, kept_before) AS (
    VALUES (DATE '2025-04-18', TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2025-04-18 03:00:00+00', DATE '-infinity'),
           (DATE '2025-05-18', TIMESTAMPTZ '2025-04-18 03:00:00+00', TIMESTAMPTZ '2025-05-18 03:00:00+00', DATE '2025-01-18'),
           (DATE '2025-06-18', TIMESTAMPTZ '2025-05-18 03:00:00+00', TIMESTAMPTZ 'infinity', DATE '2025-02-17')
), loaded AS (
    SELECT 'orders' AS source, order_id AS id, updated_at AS version, ingested_at, total_amount > 0 AS valid FROM raw_orders
    UNION ALL SELECT 'order_items', item_id, created_at, ingested_at, quantity > 0 AND unit_price > 0 FROM raw_order_items
    UNION ALL SELECT 'products', product_id, created_at, ingested_at, price > 0 FROM raw_products
), seen AS (
    SELECT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, day >= as_of_date - 90 AS kept,
           NOT kept AND day >= kept_before AS expired
    FROM (SELECT *, unnest(['orders', 'order_items', 'products']) AS source_name FROM passes)
    LEFT JOIN loaded ON source = source_name AND ingested_at <= seen_by
), judged AS (
    SELECT *, bool_or(kept) OVER same AS in_bronze,
           valid AND row_number() OVER (same ORDER BY version DESC NULLS FIRST, ingested_at DESC) = 1 AS in_silver
    FROM seen
    WINDOW same AS (PARTITION BY as_of_date, source_name, id)
)
SELECT as_of_date, source_name, count(*) FILTER (ingested_at > seen_before) AS rows_added,
       count(DISTINCT day) FILTER (expired) AS days_expired, count(*) FILTER (expired) AS rows_expired,
       count(DISTINCT day) FILTER (kept) AS days_kept, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (in_silver) AS silver_rows, count(*) FILTER (in_silver AND NOT in_bronze) AS silver_only_rows
FROM judged
GROUP BY as_of_date, source_name
