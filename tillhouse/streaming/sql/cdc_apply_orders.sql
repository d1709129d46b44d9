SELECT row_key AS order_id, after_image ->> '$.customer_id' AS customer_id, after_image ->> '$.status' AS status,
       after_image ->> '$.currency' AS currency,
       TRY_CAST(after_image ->> '$.subtotal' AS DECIMAL(12, 2)) AS subtotal,
       TRY_CAST(after_image ->> '$.discount_amount' AS DECIMAL(12, 2)) AS discount_amount,
       TRY_CAST(after_image ->> '$.tax_amount' AS DECIMAL(12, 2)) AS tax_amount,
       TRY_CAST(after_image ->> '$.shipping_amount' AS DECIMAL(12, 2)) AS shipping_amount,
       TRY_CAST(after_image ->> '$.total_amount' AS DECIMAL(12, 2)) AS total_amount,
       TRY_CAST(after_image ->> '$.created_at' AS TIMESTAMPTZ) AS created_at,
       TRY_CAST(after_image ->> '$.updated_at' AS TIMESTAMPTZ) AS updated_at, lsn
FROM live_feed_rows
WHERE topic = 'cdc.orders'
