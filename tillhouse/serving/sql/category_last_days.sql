SELECT row_number() OVER (ORDER BY date DESC, revenue DESC, category) AS row_no, date, category, revenue, units_sold,
       order_count, revenue_share_pct
FROM mart_category_performance
WHERE date >= DATE '2025-05-19'
