SELECT * EXCLUDE (fetch_date, payload_id, place), 'products' AS _source, '2025-06-18' AS _run_date
FROM product_listings
WHERE fetch_date = DATE '2025-06-18'
