SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS order_count, sum(total_amount) AS total_revenue,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (status = 'delivered') AS completed_orders,
       coalesce(sum(total_amount) FILTER (status = 'delivered'), 0) AS completed_revenue
FROM cdc_apply_orders
WHERE total_amount > 0
GROUP BY date
