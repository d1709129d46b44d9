WITH shares AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC) AS cumulative_revenue,
           sum(revenue) OVER (PARTITION BY revenue) AS tied, sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(line_total) AS revenue FROM sold_items WHERE product_id IS NOT NULL GROUP BY ALL)
)
SELECT product_id, revenue, cumulative_revenue,
       CAST(round(cumulative_revenue * 1000000 / nullif(total * 100, 0)) / 100 AS DECIMAL(22, 2))
           AS cumulative_share_pct,
       CASE WHEN (cumulative_revenue - tied) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_revenue - tied) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM shares
