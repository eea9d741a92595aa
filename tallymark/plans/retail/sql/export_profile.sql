WITH counts AS (
    SELECT count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, '')) AS "\0" FROM store_lines
)
SELECT column_name, position, data_type, row_count, row_count - filled AS missing_count
FROM (
    SELECT
        column_name,
        (row_number() OVER ())::INTEGER AS position,
        replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type
    FROM (DESCRIBE store_lines)
)
JOIN (UNPIVOT counts ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
    USING (column_name)
