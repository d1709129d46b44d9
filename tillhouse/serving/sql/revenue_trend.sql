SELECT row_number() OVER (ORDER BY date NULLS LAST) AS row_no, date, total_revenue, revenue_7day_avg
FROM mart_daily_revenue
