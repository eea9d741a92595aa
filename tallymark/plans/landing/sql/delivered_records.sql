SELECT
    * EXCLUDE pieces,
    CASE WHEN array_to_string(pieces, ',') = line AND len(pieces) = len(header)
        THEN [if(p[1] = '"', replace(p[2:-2], '""', '"'), p) FOR p IN pieces] END AS fields
FROM (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM (
        SELECT * EXCLUDE lines, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM $delivered_headers
    )
    WHERE line_no > 1 AND line <> ''
)
