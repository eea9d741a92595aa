WITH ids AS (
    SELECT 'customers' AS table_name, customer_id AS id, count(*) AS n
    FROM $customer_rows GROUP BY id
    UNION ALL SELECT 'products', product_id, count(*) FROM $product_rows GROUP BY product_id
    UNION ALL SELECT 'orders', order_id, count(*) FROM $order_lines GROUP BY order_id
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    count(id) AS distinct_ids,
    count(id) FILTER (n > 1) AS repeated_ids,
    coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_id_rows
FROM (SELECT unnest(['customers', 'products', 'orders']) AS table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
