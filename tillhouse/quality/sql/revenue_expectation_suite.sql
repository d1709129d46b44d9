WITH results(expectation, column_name, failing_rows) AS (
    SELECT 'not_null', 'date', count(*) - count(date) FROM mart_daily_revenue
    UNION ALL SELECT 'not_null', 'avg_order_value', count(*) - count(avg_order_value) FROM mart_daily_revenue
    UNION ALL SELECT 'not_null', 'total_revenue', count(*) - count(total_revenue) FROM mart_daily_revenue
    UNION ALL SELECT 'unique', 'date', count(*) FROM mart_daily_revenue
        WHERE date IN (SELECT date FROM mart_daily_revenue GROUP BY date HAVING count(*) > 1)
    UNION ALL SELECT 'between', 'total_revenue', count(*) FROM mart_daily_revenue
        WHERE total_revenue NOT BETWEEN 0 AND 1000000
    UNION ALL SELECT 'between', 'order_count', count(*) FROM mart_daily_revenue
        WHERE order_count NOT BETWEEN 1 AND 10000
    UNION ALL SELECT 'row_count', '', NULL
)
SELECT *, bool_and(success) OVER () AS suite_success
FROM (
    SELECT *, coalesce(failing_rows = 0, total_rows BETWEEN 1 AND 365) AS success
    FROM (SELECT *, (SELECT count(*) FROM mart_daily_revenue) AS total_rows FROM results)
)
