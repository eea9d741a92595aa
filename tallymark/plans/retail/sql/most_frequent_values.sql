SELECT
    column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INTEGER
        AS position,
    value,
    count(*) AS row_count
FROM (
    UNPIVOT store_lines ON customer_id, product_id, city, sub_category, ship_mode
    INTO NAME column_name VALUE value
)
GROUP BY column_name, value
QUALIFY position <= 5
