SELECT
    category,
    count(*) AS total_items,
    avg(final_price) AS avg_price,
    min(final_price) AS min_price,
    max(final_price) AS max_price
FROM $clean_listings
GROUP BY category
