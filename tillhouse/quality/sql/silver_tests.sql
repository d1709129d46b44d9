WITH results(table_name, column_name, test_name, total_rows, failures) AS (
    SELECT 'stg_orders', 'order_id', 'not_null', count(*), count(*) - count(order_id) FROM stg_orders
    UNION ALL
    SELECT 'stg_orders', 'customer_id', 'not_null', count(*), count(*) - count(customer_id) FROM stg_orders
    UNION ALL
    SELECT 'stg_orders', 'status', 'not_null', count(*), count(*) - count(status) FROM stg_orders
    UNION ALL
    SELECT 'stg_orders', 'total_amount', 'not_null', count(*), count(*) - count(total_amount) FROM stg_orders
    UNION ALL
    SELECT 'stg_orders', 'order_date', 'not_null', count(*), count(*) - count(order_date) FROM stg_orders
    UNION ALL
    SELECT 'stg_orders', 'order_id', 'unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM stg_orders GROUP BY order_id HAVING count(order_id) > 1))
    FROM stg_orders
    UNION ALL
    SELECT 'stg_orders', 'status', 'accepted_values', count(*),
           count(DISTINCT status) FILTER (status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled'))
    FROM stg_orders
    UNION ALL
    SELECT 'stg_order_items', 'item_id', 'not_null', count(*), count(*) - count(item_id) FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items', 'order_id', 'not_null', count(*), count(*) - count(order_id) FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items', 'quantity', 'not_null', count(*), count(*) - count(quantity) FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items', 'unit_price', 'not_null', count(*), count(*) - count(unit_price) FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items', 'item_id', 'unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM stg_order_items GROUP BY item_id HAVING count(item_id) > 1))
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items', 'order_id', 'relationships', count(*),
           count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM stg_orders))
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_products', 'product_id', 'not_null', count(*), count(*) - count(product_id) FROM stg_products
    UNION ALL
    SELECT 'stg_products', 'price', 'not_null', count(*), count(*) - count(price) FROM stg_products
    UNION ALL
    SELECT 'stg_products', 'product_id', 'unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM stg_products GROUP BY product_id HAVING count(product_id) > 1))
    FROM stg_products
    UNION ALL
    SELECT 'stg_inventory', 'sku_id', 'not_null', count(*), count(*) - count(sku_id) FROM stg_inventory
    UNION ALL
    SELECT 'stg_inventory', 'quantity_on_hand', 'not_null', count(*), count(*) - count(quantity_on_hand)
    FROM stg_inventory
)
SELECT table_name, column_name, test_name, failures, total_rows, if(failures = 0, 'pass', 'fail') AS check_result
FROM results
