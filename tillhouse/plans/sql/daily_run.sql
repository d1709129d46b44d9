WITH stages(place, stage, row_count, kind) AS (
    SELECT 1, 'extract_orders', count(*), 'build' FROM extract_orders
    UNION ALL SELECT 2, 'extract_products', count(*), 'build' FROM extract_products
    UNION ALL SELECT 3, 'extract_inventory', count(*), 'build' FROM extract_inventory
    UNION ALL SELECT 4, 'silver', sum(row_count), 'build' FROM full_refresh_run WHERE layer = 'silver'
    UNION ALL SELECT 5, 'silver_tests', count(*), 'gate' FROM silver_tests WHERE check_result = 'fail'
    UNION ALL SELECT 6, 'gold', sum(row_count), 'build' FROM full_refresh_run WHERE layer = 'gold'
    UNION ALL SELECT 7, 'gold_tests', count(*), 'gate' FROM gold_tests WHERE check_result = 'fail'
    UNION ALL SELECT 8, 'revenue_expectation_suite', count(*), 'suite' FROM revenue_expectation_suite WHERE NOT success
), judged AS (
    SELECT *, if(kind <> 'build' AND row_count > 0, 'warned', 'success') AS unblocked_status,
           min(place) FILTER (kind = 'gate' AND row_count > 0) OVER () AS blocked_at
    FROM stages
)
SELECT 1 AS attempt, stage,
       CASE WHEN place = blocked_at THEN 'failed' WHEN place > blocked_at THEN 'skipped' ELSE unblocked_status END
           AS status,
       CAST(if(place > blocked_at, NULL, row_count) AS BIGINT) AS row_count
FROM judged
UNION ALL
SELECT 2, stage, unblocked_status, CAST(row_count AS BIGINT) FROM judged WHERE place >= blocked_at
