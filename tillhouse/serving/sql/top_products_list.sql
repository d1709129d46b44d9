SELECT row_number() OVER (ORDER BY rank, product_id NULLS LAST) AS row_no, rank, product_id, product_name,
       coalesce(product_name, product_id) AS display_name, category, total_revenue, units_sold, order_count,
       avg_selling_price,
       CAST(round(total_revenue * 1000000 / nullif(max(total_revenue) OVER () * 100, 0)) / 100 AS DECIMAL(22, 2))
           AS leader_share_pct
FROM mart_top_products
QUALIFY row_no <= 10
