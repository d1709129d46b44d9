WITH documents AS (
    SELECT fetch_date, payload_id, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS document
    FROM product_payloads
), lists AS (
    SELECT fetch_date, payload_id, json_type(document) = 'OBJECT' AS fallback,
           json_extract(CASE WHEN fallback THEN document -> '$.products' ELSE document END, '$[*]') AS entries
    FROM documents
), entries AS (
    SELECT fetch_date, payload_id, fallback, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
    FROM lists
)
SELECT fetch_date, payload_id, place, entry ->> '$.id' AS product_id, entry ->> '$.title' AS title,
       coalesce(entry ->> '$.category', CASE WHEN fallback THEN 'general' END) AS category,
       TRY_CAST(entry ->> '$.price' AS DECIMAL(10, 2)) AS price,
       coalesce(entry ->> '$.description', CASE WHEN fallback THEN '' END) AS description,
       CASE WHEN fallback THEN coalesce(entry ->> '$.thumbnail', '') ELSE entry ->> '$.image' END AS image_url,
       TRY_CAST(coalesce(if(fallback, entry ->> '$.rating', entry ->> '$.rating.rate'), '0') AS DECIMAL(3, 2))
           AS rating_rate,
       TRY_CAST(coalesce(if(fallback, entry ->> '$.stock', entry ->> '$.rating.count'), '0') AS INTEGER) AS rating_count
FROM entries
WHERE json_type(entry) = 'OBJECT'
