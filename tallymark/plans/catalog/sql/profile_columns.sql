WITH counts AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM $listings_without_blanks)
SELECT column_name, position, data_type, row_count, row_count - filled AS missing_count
FROM (
    SELECT
        column_name,
        (row_number() OVER ())::INTEGER AS position,
        replace(lower(column_type), 'varchar', 'string') AS data_type
    FROM (DESCRIBE product_listings)
)
JOIN (UNPIVOT counts ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
    USING (column_name)
