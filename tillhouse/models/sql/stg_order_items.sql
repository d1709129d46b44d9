SELECT * EXCLUDE (ingested_at)
FROM raw_order_items
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY created_at DESC NULLS FIRST, ingested_at DESC) = 1
    AND quantity > 0 AND unit_price > 0
