WITH texts AS (
    SELECT product_id, source_column, try_cast(text AS JSON) AS doc
    FROM product_listings UNPIVOT (
        text FOR source_column
        IN (product_details, amount_of_stars, product_specifications, more_offers, sizes)
    )
    WHERE product_id IS NOT NULL
),
elements AS (
    SELECT product_id, source_column, unnest(doc -> '$[*]') AS element
    FROM texts
    WHERE source_column IN ('product_specifications', 'more_offers', 'sizes')
        AND list_distinct(json_type(doc, '$[*]')) = ['OBJECT']
)
SELECT product_id, source_column, unnest(json_keys(doc)) AS attribute, unnest(doc ->> '$.*') AS value
FROM texts
WHERE source_column IN ('product_details', 'amount_of_stars')
UNION
SELECT
    product_id,
    source_column,
    if(stem IS NULL, 'size', element ->> (stem || '_name')),
    element ->> coalesce(stem || '_value', 'size')
FROM elements
LEFT JOIN (VALUES ('product_specifications', 'specification'), ('more_offers', 'offer'))
    stems(source_column, stem) USING (source_column)
