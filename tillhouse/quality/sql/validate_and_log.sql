SELECT table_name, column_name, check_name, check_result, count(*) FILTER (NOT added) AS entries_before,
       count(*) FILTER (added) AS entries_added, CAST(sum(coalesce(failing_rows, 0)) AS BIGINT) AS failing_rows
FROM (
    SELECT table_name, column_name, check_name, check_result, failing_rows, false AS added FROM quality_results
    UNION ALL SELECT 'orders', column_name, check_name, 'fail', 1, true FROM orders_contract_violations
    UNION ALL SELECT 'products', column_name, check_name, 'fail', 1, true FROM products_contract_violations
    UNION ALL SELECT 'inventory', column_name, check_name, 'fail', 1, true FROM inventory_contract_violations
)
GROUP BY table_name, column_name, check_name, check_result
