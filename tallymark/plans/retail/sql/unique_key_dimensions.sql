SELECT customer_id, customer_name, segment, region, city, state, country, variants
FROM store_lines
JOIN (SELECT customer_id, count(*) AS variants FROM $customer_rows GROUP BY ALL) USING (customer_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY order_date DESC, row_id DESC, customer_name, segment, region, city, state, country
) = 1
