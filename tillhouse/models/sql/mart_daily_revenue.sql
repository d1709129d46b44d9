-- Quotients are taken between whole numbers of cents, where a half is exact in floating point.
WITH days AS (
    SELECT order_date AS date, count(*) AS order_count, sum(total_amount) AS total_revenue,
           count(*) FILTER (is_cancelled) AS cancelled_orders, count(*) FILTER (is_completed) AS completed_orders,
           coalesce(sum(total_amount) FILTER (is_completed), 0) AS completed_revenue
    FROM stg_orders
    GROUP BY order_date
)
SELECT date, order_count, total_revenue,
       CAST(round(total_revenue * 100 / order_count) / 100 AS DECIMAL(22, 2)) AS avg_order_value,
       cancelled_orders, completed_orders, completed_revenue,
       CAST(round(sum(total_revenue) OVER week * 100 / count(*) OVER week) / 100 AS DECIMAL(22, 2)) AS revenue_7day_avg,
       lag(total_revenue) OVER (ORDER BY date NULLS LAST) AS prev_day_revenue,
       CAST(round((total_revenue - prev_day_revenue) * 1000000 / (prev_day_revenue * 100)) / 100 AS DECIMAL(22, 2))
           AS revenue_growth_pct
FROM days
WINDOW week AS (ORDER BY date NULLS LAST ROWS 6 PRECEDING)
