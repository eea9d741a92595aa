WITH nulls AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM store_lines)
SELECT *, (observed = 0) <> (check_name = 'row_count') AS passed
FROM (
    SELECT 'schema', '*', 0
    UNION ALL SELECT 'row_count', '*', count(*) FROM store_lines
    UNION ALL SELECT 'nulls', * FROM (UNPIVOT nulls ON COLUMNS(*))
    UNION ALL SELECT 'duplicate_rows', '*', count(*) - count(DISTINCT s) FROM store_lines s
    UNION ALL
    SELECT 'duplicate_keys', 'row_id', count(*) - count(DISTINCT [row_id]) FROM store_lines
) AS checks(check_name, column_name, observed)
