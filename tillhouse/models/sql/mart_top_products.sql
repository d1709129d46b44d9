WITH totals AS (
    SELECT product_id, count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units_sold,
           sum(line_total) AS total_revenue,
           CAST(round(sum(unit_price) * 100 / count(*)) / 100 AS DECIMAL(22, 2)) AS avg_selling_price
    FROM sold_items
    GROUP BY product_id
)
SELECT rank() OVER (ORDER BY total_revenue DESC) AS rank, product_id, title AS product_name, category, order_count,
       units_sold, total_revenue, avg_selling_price, price AS list_price,
       rank() OVER (ORDER BY units_sold DESC) AS units_rank
FROM totals
LEFT JOIN stg_products USING (product_id)
