WITH results(table_name, column_name, test_name, total_rows, failures) AS (
    SELECT 'mart_daily_revenue', 'date', 'not_null', count(*), count(*) - count(date) FROM mart_daily_revenue
    UNION ALL
    SELECT 'mart_daily_revenue', 'total_revenue', 'not_null', count(*), count(*) - count(total_revenue)
    FROM mart_daily_revenue
    UNION ALL
    SELECT 'mart_daily_revenue', 'order_count', 'not_null', count(*), count(*) - count(order_count)
    FROM mart_daily_revenue
    UNION ALL
    SELECT 'mart_daily_revenue', 'date', 'unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM mart_daily_revenue GROUP BY date HAVING count(date) > 1))
    FROM mart_daily_revenue
    UNION ALL
    SELECT 'mart_category_performance', 'date', 'not_null', count(*), count(*) - count(date)
    FROM mart_category_performance
    UNION ALL
    SELECT 'mart_category_performance', 'category', 'not_null', count(*), count(*) - count(category)
    FROM mart_category_performance
    UNION ALL
    SELECT 'mart_inventory_health', 'sku_id', 'not_null', count(*), count(*) - count(sku_id)
    FROM mart_inventory_health
    UNION ALL
    SELECT 'mart_inventory_health', 'status_flag', 'accepted_values', count(*),
           count(DISTINCT status_flag) FILTER (status_flag NOT IN ('out_of_stock', 'low_stock', 'healthy', 'overstock'))
    FROM mart_inventory_health
    UNION ALL
    SELECT 'mart_top_products', 'product_id', 'not_null', count(*), count(*) - count(product_id)
    FROM mart_top_products
    UNION ALL
    SELECT 'mart_top_products', 'rank', 'not_null', count(*), count(*) - count(rank) FROM mart_top_products
    UNION ALL
    SELECT 'mart_top_products', 'product_id', 'unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM mart_top_products GROUP BY product_id HAVING count(product_id) > 1))
    FROM mart_top_products
)
SELECT table_name, column_name, test_name, failures, total_rows, if(failures = 0, 'pass', 'fail') AS check_result
FROM results
