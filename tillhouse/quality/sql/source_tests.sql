WITH results(table_name, column_name, test_name, total_rows, failures) AS (
    SELECT 'orders', 'order_id', 'not_null', count(*), count(*) - count(order_id) FROM raw_orders
    UNION ALL
    SELECT 'orders', 'status', 'not_null', count(*), count(*) - count(status) FROM raw_orders
    UNION ALL
    SELECT 'orders', 'total_amount', 'not_null', count(*), count(*) - count(total_amount) FROM raw_orders
    UNION ALL
    SELECT 'orders', 'order_id', 'unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM raw_orders GROUP BY order_id HAVING count(order_id) > 1))
    FROM raw_orders
    UNION ALL
    SELECT 'orders', 'status', 'accepted_values', count(*),
           count(DISTINCT status) FILTER (status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled'))
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', 'item_id', 'not_null', count(*), count(*) - count(item_id) FROM raw_order_items
    UNION ALL
    SELECT 'order_items', 'quantity', 'not_null', count(*), count(*) - count(quantity) FROM raw_order_items
    UNION ALL
    SELECT 'order_items', 'item_id', 'unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM raw_order_items GROUP BY item_id HAVING count(item_id) > 1))
    FROM raw_order_items
    UNION ALL
    SELECT 'customers', 'customer_id', 'not_null', count(*), count(*) - count(customer_id) FROM raw_customers
    UNION ALL
    SELECT 'customers', 'email', 'not_null', count(*), count(*) - count(email) FROM raw_customers
    UNION ALL
    SELECT 'customers', 'customer_id', 'unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(customer_id) > 1))
    FROM raw_customers
    UNION ALL
    SELECT 'customers', 'email', 'unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM raw_customers GROUP BY email HAVING count(email) > 1))
    FROM raw_customers
    UNION ALL
    SELECT 'products', 'product_id', 'not_null', count(*), count(*) - count(product_id) FROM raw_products
    UNION ALL
    SELECT 'products', 'product_id', 'unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM raw_products GROUP BY product_id HAVING count(product_id) > 1))
    FROM raw_products
    UNION ALL
    SELECT 'inventory', 'sku_id', 'not_null', count(*), count(*) - count(sku_id) FROM raw_inventory
)
SELECT table_name, column_name, test_name, failures, total_rows, if(failures = 0, 'pass', 'fail') AS check_result
FROM results
