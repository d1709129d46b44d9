SELECT row_number() OVER (ORDER BY date DESC) AS row_no, date, total_revenue, order_count, avg_order_value,
       revenue_7day_avg, prev_day_revenue, revenue_growth_pct
FROM mart_daily_revenue
WHERE date >= DATE '2025-05-19'
