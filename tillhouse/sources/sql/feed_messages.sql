WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS document
    FROM change_feed
    WHERE topic IN ('cdc.orders', 'cdc.order_items', 'cdc.customers')
)
SELECT message_id, topic, payload, received_at, document ->> '$.op' AS op,
       TRY_CAST(regexp_extract(document ->> '$.source.lsn', '^-?\d+$') AS BIGINT) AS lsn,
       TRY_CAST(document ->> '$.ts_ms' AS BIGINT) AS ts_ms,
       document -> '$.before' AS before_image, document -> '$.after' AS after_image,
       if(op = 'd', before_image, after_image) ->> (
           CASE topic WHEN 'cdc.orders' THEN '$.order_id' WHEN 'cdc.order_items' THEN '$.item_id'
                      WHEN 'cdc.customers' THEN '$.customer_id' END
       ) AS row_key,
       coalesce(op IN ('r', 'c', 'u', 'd') AND lsn IS NOT NULL AND row_key IS NOT NULL, false) AS is_change
FROM documents
