SELECT product_id, title, category, price, description, image_url,
       CAST(coalesce(rating, 0) AS DECIMAL(3, 2)) AS rating, coalesce(rating_count, 0) AS rating_count, created_at
FROM raw_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS FIRST, ingested_at DESC) = 1
    AND price > 0
