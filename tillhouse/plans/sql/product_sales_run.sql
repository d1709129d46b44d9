WITH runs(run, landed_by, fetched_by) AS (
    VALUES (1, TIMESTAMPTZ '2025-06-17 03:00:00+00', DATE '2025-06-17'), (2, TIMESTAMPTZ 'infinity', DATE 'infinity')
), live_orders AS (
    SELECT run, order_id FROM raw_orders JOIN runs ON ingested_at <= landed_by
    QUALIFY row_number() OVER (PARTITION BY run, order_id ORDER BY updated_at DESC NULLS FIRST, ingested_at DESC) = 1
        AND total_amount > 0 AND status <> 'cancelled'
), items AS (
    SELECT * FROM raw_order_items JOIN runs ON ingested_at <= landed_by
    QUALIFY row_number() OVER (PARTITION BY run, item_id ORDER BY created_at DESC NULLS FIRST, ingested_at DESC) = 1
        AND quantity > 0 AND unit_price > 0
), entries AS (
    SELECT * FROM (SELECT * FROM product_listings WHERE product_id IS NOT NULL UNION ALL BY NAME SELECT * FROM stg_products)
    JOIN runs ON coalesce(fetch_date <= fetched_by, true)
    QUALIFY row_number() OVER (
        PARTITION BY run, product_id ORDER BY fetch_date DESC NULLS LAST, payload_id DESC, place DESC
    ) = 1 AND price > 0
), totals AS (
    SELECT run, product_id, count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units_sold,
           sum(line_total) AS total_revenue,
           CAST(round(sum(unit_price) * 100 / count(*)) / 100 AS DECIMAL(22, 2)) AS avg_selling_price
    FROM items JOIN live_orders USING (run, order_id)
    GROUP BY run, product_id
), marts AS (
    SELECT run, rank() OVER (PARTITION BY run ORDER BY total_revenue DESC) AS rank, product_id, title AS product_name,
           category, order_count, units_sold, total_revenue, avg_selling_price, price AS list_price,
           rank() OVER (PARTITION BY run ORDER BY units_sold DESC) AS units_rank
    FROM totals LEFT JOIN entries USING (run, product_id)
)
SELECT n.* EXCLUDE (run), o.rank AS old_rank, o.total_revenue AS old_revenue, o.list_price AS old_list_price
FROM marts n
LEFT JOIN marts o ON o.run = 1 AND o.product_id IS NOT DISTINCT FROM n.product_id
WHERE n.run = 2
