SELECT *,
       CAST(round(revenue * 1000000 / nullif(sum(revenue) OVER (PARTITION BY date) * 100, 0)) / 100 AS DECIMAL(22, 2))
           AS revenue_share_pct
FROM (
    SELECT order_date AS date, category, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS units_sold,
           sum(line_total) AS revenue
    FROM sold_items
    JOIN stg_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
