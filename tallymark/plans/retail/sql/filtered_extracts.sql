SELECT
    selection,
    count(s.present) AS row_count,
    sum(sales)::DECIMAL(20, 2) AS total_sales,
    avg(sales) AS avg_sales
FROM (SELECT unnest(['all', 'west', 'furniture', 'technology']) AS selection)
LEFT JOIN (SELECT *, true AS present FROM store_lines) s
    ON CASE selection
        WHEN 'west' THEN region = 'West'
        WHEN 'furniture' THEN category = 'Furniture'
        WHEN 'technology' THEN category = 'Technology'
        ELSE true
    END
GROUP BY selection
