WITH changes AS (
    SELECT row_key AS customer_id, lsn, op, make_timestamp(ts_ms * 1000) AT TIME ZONE 'UTC' AS changed_at,
           [after_image ->> '$.city', after_image ->> '$.country', after_image ->> '$.segment'] AS profile
    FROM feed_changes
    WHERE topic = 'cdc.customers'
), bounds AS (
    SELECT * FROM changes
    WINDOW history AS (PARTITION BY customer_id ORDER BY lsn)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER history = 'd' OR profile IS DISTINCT FROM lag(profile) OVER history
)
SELECT customer_id, count(*) FILTER (op <> 'd') OVER history AS version_no, profile[1] AS city, profile[2] AS country,
       profile[3] AS segment, changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
       lead(lsn) OVER history IS NULL AS is_current
FROM bounds
WINDOW history AS (PARTITION BY customer_id ORDER BY lsn)
QUALIFY op <> 'd'
