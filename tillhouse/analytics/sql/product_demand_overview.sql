WITH interest AS (
    SELECT product_id, count(DISTINCT session_id) FILTER (event_type = 'product_view') AS views,
           count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS carts
    FROM web_events
    WHERE event_time >= TIMESTAMPTZ '2025-05-19 00:00:00+00'
    GROUP BY product_id
), recent AS (
    SELECT product_id, sum(quantity) AS units, sum(line_total) AS paid
    FROM sold_items
    WHERE order_date >= DATE '2025-05-19'
    GROUP BY product_id
), stock AS (
    SELECT product_id, sum(quantity_on_hand) AS on_hand FROM stg_inventory GROUP BY product_id
)
SELECT product_id, category, coalesce(views, 0) AS view_sessions, coalesce(carts, 0) AS cart_sessions,
       CAST(round(carts * 10000 / nullif(views, 0)) / 100 AS DECIMAL(22, 2)) AS cart_rate_pct,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold, coalesce(paid, 0) AS revenue,
       CAST(coalesce(on_hand, 0) AS BIGINT) AS units_on_hand, cart_sessions > 0 AND units_on_hand = 0 AS wanted_but_out
FROM stg_products
LEFT JOIN interest USING (product_id)
LEFT JOIN recent USING (product_id)
LEFT JOIN stock USING (product_id)
