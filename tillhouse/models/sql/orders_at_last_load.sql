SELECT order_id, customer_id, status, currency, coalesce(subtotal, 0) AS subtotal,
       coalesce(discount_amount, 0) AS discount_amount, coalesce(tax_amount, 0) AS tax_amount,
       coalesce(shipping_amount, 0) AS shipping_amount, total_amount, created_at, updated_at,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
       status = 'delivered' AS is_completed, status = 'cancelled' AS is_cancelled
FROM raw_orders
WHERE ingested_at <= TIMESTAMPTZ '2025-06-11 03:00:00+00'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS FIRST, ingested_at DESC) = 1
    AND total_amount > 0
