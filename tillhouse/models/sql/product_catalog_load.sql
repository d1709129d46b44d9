SELECT product_id, title, category, price, description, image_url, rating, rating_count, 'existing' AS origin
FROM raw_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingested_at DESC) = 1
UNION ALL
SELECT product_id, left(title, 500), left(coalesce(category, 'general'), 100), price,
       left(coalesce(description, ''), 2000), left(coalesce(image_url, ''), 500), rating_rate, rating_count, 'inserted'
FROM product_listings
WHERE product_id IS NOT NULL AND title IS NOT NULL AND price IS NOT NULL
    AND product_id NOT IN (SELECT product_id FROM raw_products)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetch_date, payload_id, place) = 1
