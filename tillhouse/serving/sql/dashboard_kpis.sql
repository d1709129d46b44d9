SELECT total_revenue_mtd, order_count_mtd,
       (
           SELECT CAST(coalesce(round(sum(avg_order_value) * 100 / count(*)), 0) / 100 AS DECIMAL(22, 2))
           FROM mart_daily_revenue WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
       ) AS aov,
       revenue_growth_pct, (SELECT count(*) FROM inventory_alerts) AS inventory_alerts
FROM revenue_month_summary
