WITH snapshots AS (
    SELECT * FROM product_listings
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_date, product_id ORDER BY payload_id DESC, place DESC) = 1
)
SELECT product_id,
       CASE WHEN o.product_id IS NULL THEN 'added'
            WHEN n.product_id IS NULL THEN 'removed'
            WHEN o.price IS DISTINCT FROM n.price THEN 'repriced'
            WHEN o.title IS DISTINCT FROM n.title OR o.category IS DISTINCT FROM n.category THEN 'edited'
       END AS change_type,
       o.price AS old_price, n.price AS new_price, o.title AS old_title, n.title AS new_title,
       o.category AS old_category, n.category AS new_category
FROM (SELECT * FROM snapshots WHERE fetch_date = DATE '2025-06-17') o
FULL JOIN (SELECT * FROM snapshots WHERE fetch_date = DATE '2025-06-18') n USING (product_id)
WHERE change_type IS NOT NULL
