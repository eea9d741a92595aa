-- The date in the outer query's column date_text.
SELECT CASE WHEN parts.y > '0000' THEN try_cast(
    concat_ws('-', parts.y, coalesce(nullif(parts.m, ''), '1'), coalesce(nullif(parts.d, ''), '1'))
    AS DATE
) END AS day
FROM (
    SELECT regexp_extract(
        date_text,
        '(?s)^[[:space:]]*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?[[:space:]]*$',
        ['y', 'm', 'd']
    ) AS parts
)
