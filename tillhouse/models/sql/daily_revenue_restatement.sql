WITH days AS (
    SELECT order_date AS date, count(*) AS order_count, sum(total_amount) AS total_revenue,
           count(*) FILTER (is_cancelled) AS cancelled_orders, count(*) FILTER (is_completed) AS completed_orders,
           coalesce(sum(total_amount) FILTER (is_completed), 0) AS completed_revenue
    FROM orders_at_last_load
    GROUP BY order_date
), published AS (
    SELECT *, lag(total_revenue) OVER (ORDER BY date NULLS LAST) AS prev_day_revenue,
           CAST(round(sum(total_revenue) OVER week * 100 / count(*) OVER week) / 100 AS DECIMAL(22, 2))
               AS revenue_7day_avg
    FROM days
    WINDOW week AS (ORDER BY date NULLS LAST ROWS 6 PRECEDING)
)
SELECT coalesce(n.date, o.date) AS date,
       CASE WHEN o.order_count IS NULL THEN 'added'
            WHEN n.order_count IS NULL THEN 'removed'
            WHEN o.order_count <> n.order_count OR o.total_revenue <> n.total_revenue
                OR o.cancelled_orders <> n.cancelled_orders OR o.completed_orders <> n.completed_orders
                OR o.completed_revenue <> n.completed_revenue THEN 'restated'
            WHEN o.revenue_7day_avg <> n.revenue_7day_avg
                OR o.prev_day_revenue IS DISTINCT FROM n.prev_day_revenue THEN 'window_only'
            ELSE 'unchanged' END AS change_type,
       o.total_revenue AS old_revenue, n.order_count, n.total_revenue, n.revenue_7day_avg, n.revenue_growth_pct
FROM published o
FULL JOIN mart_daily_revenue n ON o.date IS NOT DISTINCT FROM n.date
