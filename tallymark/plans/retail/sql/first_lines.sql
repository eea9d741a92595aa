SELECT (row_number() OVER ())::INTEGER AS position, *
FROM (
    SELECT row_id, order_id, order_date, customer_id, product_id, sales FROM store_lines
    ORDER BY ALL NULLS LAST
    LIMIT 5
)
