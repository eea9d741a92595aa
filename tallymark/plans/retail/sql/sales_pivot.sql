SELECT
    category,
    sub_category,
    (sum(sales) FILTER (region = 'West'))::DECIMAL(20, 2) AS west,
    (sum(sales) FILTER (region = 'East'))::DECIMAL(20, 2) AS east,
    (sum(sales) FILTER (region = 'Central'))::DECIMAL(20, 2) AS central,
    (sum(sales) FILTER (region = 'South'))::DECIMAL(20, 2) AS south,
    (sum(sales) FILTER (
        region IS NULL OR region NOT IN ('West', 'East', 'Central', 'South')
    ))::DECIMAL(20, 2) AS other_regions
FROM store_lines
GROUP BY category, sub_category
