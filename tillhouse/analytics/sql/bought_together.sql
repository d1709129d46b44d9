WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM basket_members
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, a.orders, b.orders AS other_orders, count(*) AS pair_orders
    FROM counted a
    JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY pair_orders DESC, other_product_id) AS row_no,
       other_product_id, pair_orders, pair_orders / orders AS confidence,
       pair_orders / orders * (SELECT count(DISTINCT order_id) FROM basket_members) / other_orders AS lift
FROM pairs
WHERE pair_orders >= 2
QUALIFY row_no <= 5
