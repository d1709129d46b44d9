WITH may AS (
    SELECT sum(total_revenue) * 100 AS cents FROM mart_daily_revenue
    WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
), june AS (
    SELECT coalesce(sum(total_revenue), 0) AS total_revenue_mtd,
           CAST(coalesce(sum(order_count), 0) AS BIGINT) AS order_count_mtd, coalesce(avg(avg_order_value), 0) AS aov
    FROM mart_daily_revenue
    WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
)
SELECT *,
       (SELECT CAST(round((total_revenue_mtd * 100 - cents) * 10000 / cents) / 100 AS DECIMAL(22, 2)) FROM may)
           AS revenue_growth_pct
FROM june
