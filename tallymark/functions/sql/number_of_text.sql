-- The number in the outer query's column number_text.
SELECT CASE WHEN isfinite(parsed) THEN parsed END AS number
FROM (
    SELECT try_cast(regexp_extract(
        number_text,
        '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$',
        1
    ) AS DOUBLE) AS parsed
)
