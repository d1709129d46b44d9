SELECT fetch_date, payload_id, product_id, rule.column_name, rule.check_name, rule.failure_case
FROM (SELECT *, count(*) OVER (PARTITION BY fetch_date, product_id) AS copies FROM product_listings),
LATERAL (VALUES
    ('product_id', 'not_null', product_id IS NULL, NULL),
    ('title', 'not_null', title IS NULL, NULL),
    ('price', 'not_null', price IS NULL, NULL),
    ('product_id', 'unique', product_id IS NOT NULL AND copies > 1, product_id),
    ('price', 'min_value', price <= 0, CAST(price AS VARCHAR))
) rule(column_name, check_name, broken, failure_case)
WHERE broken
