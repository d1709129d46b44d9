SELECT * FROM mart_daily_revenue
