SELECT row_key AS item_id, after_image ->> '$.order_id' AS order_id, after_image ->> '$.product_id' AS product_id,
       TRY_CAST(regexp_extract(after_image ->> '$.quantity', '^[+-]?\d+$') AS INTEGER) AS quantity,
       TRY_CAST(after_image ->> '$.unit_price' AS DECIMAL(10, 2)) AS unit_price,
       quantity * CAST(unit_price AS DECIMAL(22, 2)) AS line_total,
       TRY_CAST(after_image ->> '$.created_at' AS TIMESTAMPTZ) AS created_at, lsn
FROM live_feed_rows
WHERE topic = 'cdc.order_items'
