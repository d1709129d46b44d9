WITH pairs AS (
    SELECT order_id, [a.product_id, b.product_id] AS items
    FROM basket_members a JOIN basket_members b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
), triples AS (
    SELECT order_id, list_append(p.items, product_id) AS items
    FROM pairs p JOIN basket_members USING (order_id)
    WHERE p.items[2] < product_id
    QUALIFY count(*) OVER (PARTITION BY p.items, product_id) >= 5
), quadruples AS (
    SELECT order_id, list_append(t.items, product_id) AS items
    FROM triples t JOIN basket_members USING (order_id)
    WHERE t.items[3] < product_id
    QUALIFY count(*) OVER (PARTITION BY t.items, product_id) >= 5
)
SELECT array_to_string(items, ',') AS bundle, CAST(len(items) AS INTEGER) AS bundle_size, count(*) AS order_count
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples UNION ALL SELECT * FROM quadruples)
GROUP BY items
