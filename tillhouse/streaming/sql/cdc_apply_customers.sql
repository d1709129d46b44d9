SELECT row_key AS customer_id, after_image ->> '$.email' AS email, after_image ->> '$.first_name' AS first_name,
       after_image ->> '$.last_name' AS last_name, after_image ->> '$.city' AS city,
       after_image ->> '$.country' AS country, after_image ->> '$.segment' AS segment,
       TRY_CAST(after_image ->> '$.created_at' AS TIMESTAMPTZ) AS created_at,
       TRY_CAST(after_image ->> '$.updated_at' AS TIMESTAMPTZ) AS updated_at, lsn
FROM live_feed_rows
WHERE topic = 'cdc.customers'
