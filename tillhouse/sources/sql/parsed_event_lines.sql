WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN CAST(line AS JSON) END AS document
    FROM event_lines
)
SELECT line_id, file_name, landed_at,
       document ->> '$.event_id' AS event_id, document ->> '$.session_id' AS session_id,
       document ->> '$.user_id' AS user_id, document ->> '$.event_type' AS event_type,
       document ->> '$.product_id' AS product_id, document ->> '$.page_url' AS page_url,
       TRY_CAST(
           regexp_extract(regexp_replace(document ->> '$.timestamp', '(T\d\d:\d\d)([Z+-])', '\1:00\2'),
                          '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$')
           AS TIMESTAMPTZ
       ) AS event_time,
       document ->> '$.properties.device_type' AS device_type,
       document ->> '$.properties.traffic_source' AS traffic_source,
       TRY_CAST(regexp_extract(document ->> '$.properties.time_on_page_seconds', '^[+-]?\d+$') AS INTEGER)
           AS time_on_page_seconds,
       TRY_CAST(regexp_extract(document ->> '$.properties.quantity', '^[+-]?\d+$') AS INTEGER) AS quantity,
       TRY_CAST(document ->> '$.properties.cart_value' AS DECIMAL(12, 2)) AS cart_value,
       document ->> '$.properties.order_id' AS order_id,
       TRY_CAST(document ->> '$.properties.order_value' AS DECIMAL(12, 2)) AS order_value,
       CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
            WHEN document IS NULL THEN 'malformed'
            WHEN event_time IS NULL THEN 'bad_time'
            ELSE 'good' END AS verdict
FROM documents
