SELECT product_id, product_name, category, sub_category, variants
FROM store_lines
JOIN (SELECT product_id, count(*) AS variants FROM $product_rows GROUP BY ALL) USING (product_id)
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY order_date DESC, row_id DESC, product_name, category, sub_category
) = 1
