SELECT order_id, ingested_at, rule.column_name, rule.check_name, left(rule.failure_case, 500) AS failure_case
FROM (SELECT *, count(*) OVER (PARTITION BY ingested_at, order_id) AS copies FROM raw_orders),
LATERAL (VALUES
    ('order_id', 'not_null', order_id IS NULL, NULL),
    ('customer_id', 'not_null', customer_id IS NULL, NULL),
    ('status', 'not_null', status IS NULL, NULL),
    ('total_amount', 'not_null', total_amount IS NULL, NULL),
    ('created_at', 'not_null', created_at IS NULL, NULL),
    ('order_id', 'unique', order_id IS NOT NULL AND copies > 1, order_id),
    ('status', 'accepted_values', status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled'), status),
    ('total_amount', 'min_value', total_amount < 0, CAST(total_amount AS VARCHAR))
) rule(column_name, check_name, broken, failure_case)
WHERE broken
