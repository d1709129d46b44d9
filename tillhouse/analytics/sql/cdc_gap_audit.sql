WITH compared AS (
    SELECT *, lag(op, 1, 'd') OVER history <> 'd' AS live, lag(after_image) OVER history AS expected
    FROM feed_changes
    WINDOW history AS (PARTITION BY topic, row_key ORDER BY lsn)
)
SELECT topic, row_key, lsn, op,
       CASE WHEN op IN ('u', 'd') AND NOT live THEN 'missing_insert'
            WHEN op = 'c' AND live THEN 'missing_delete'
            WHEN op IN ('u', 'd') AND len(list_filter(
                list_concat(json_keys(before_image), json_keys(expected)),
                lambda field: (before_image ->> field) IS DISTINCT FROM (expected ->> field)
            )) > 0 THEN 'missing_update'
       END AS problem
FROM compared
WHERE problem IS NOT NULL
