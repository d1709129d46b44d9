SELECT category, coalesce(c.segment, 'unknown') AS segment, count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS units_sold, sum(line_total) AS revenue
FROM cdc_apply_order_items
JOIN cdc_apply_orders USING (order_id)
JOIN stg_products USING (product_id)
LEFT JOIN cdc_apply_customers c USING (customer_id)
WHERE quantity > 0 AND unit_price > 0 AND total_amount > 0 AND status IS DISTINCT FROM 'cancelled'
    AND category IS NOT NULL
GROUP BY ALL
