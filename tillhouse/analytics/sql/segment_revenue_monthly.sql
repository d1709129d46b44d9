SELECT CASE grouping(segment, country) WHEN 0 THEN 'country' WHEN 1 THEN 'segment' ELSE 'month' END AS grain,
       order_month, segment, country, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
       sum(total_amount) AS revenue,
       CAST(round(revenue * 100 / order_count) / 100 AS DECIMAL(22, 2)) AS avg_order_value
FROM dated_orders
GROUP BY order_month, ROLLUP (segment, country)
