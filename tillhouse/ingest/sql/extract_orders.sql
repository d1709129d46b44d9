SELECT o.* EXCLUDE (ingested_at), c.email AS customer_email, c.segment AS customer_segment,
       'orders' AS _source, '2025-06-18' AS _run_date
FROM changed_orders o
JOIN raw_customers c USING (customer_id)
