WITH versions AS (
    SELECT product_id, updated_at, price FROM raw_products
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY ingested_at DESC) = 1
)
SELECT s.product_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS item_count,
       count(*) FILTER (price > 0) AS priced_items,
       coalesce(sum(quantity * CAST(price AS DECIMAL(22, 2))) FILTER (price > 0), 0) AS list_revenue,
       coalesce(sum(line_total) FILTER (price > 0), 0) AS paid_revenue,
       CAST(round((list_revenue - paid_revenue) * 1000000 / nullif(list_revenue * 100, 0)) / 100 AS DECIMAL(22, 2))
           AS markdown_pct
FROM (SELECT * FROM sold_items WHERE product_id IS NOT NULL AND ordered_at IS NOT NULL) s
ASOF LEFT JOIN versions v ON s.product_id = v.product_id AND s.ordered_at >= v.updated_at
GROUP BY s.product_id, order_month
