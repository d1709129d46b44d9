SELECT o.*, CAST(date_trunc('month', order_date) AS DATE) AS order_month, coalesce(c.segment, 'unknown') AS segment,
       coalesce(c.country, 'unknown') AS country
FROM stg_orders o
LEFT JOIN raw_customers c USING (customer_id)
WHERE NOT is_cancelled AND order_date IS NOT NULL
