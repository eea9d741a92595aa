WITH names AS (
    SELECT file_name, generate_subscripts(header, 1) AS place, unnest(header) AS column_name
    FROM $delivered_headers
), cells AS (
    SELECT * FROM (
        SELECT file_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS cell
        FROM $delivered_records
    )
    WHERE cell <> ''
)
SELECT
    file_name,
    place::INTEGER AS position,
    column_name,
    count(cell) AS value_count,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        WHEN bool_and(length(cell) = 10 AND cell = coalesce(try_cast(cell AS DATE)::VARCHAR, ''))
            THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM names LEFT JOIN cells USING (file_name, place)
GROUP BY file_name, place, column_name
