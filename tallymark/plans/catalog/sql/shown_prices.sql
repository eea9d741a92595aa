SELECT final_price AS text, count(*) AS row_count, number AS price
FROM (SELECT *, regexp_replace(final_price, '[₹,"]', '', 'g') AS number_text FROM product_listings),
    LATERAL $number_of_text
GROUP BY ALL
