WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, min(order_month) AS cohort_month FROM dated_orders
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
    )
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(total_amount) AS revenue,
       CAST(round(active_customers * 10000 / cohort_size) / 100 AS DECIMAL(22, 2)) AS retention_pct
FROM dated_orders
JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
