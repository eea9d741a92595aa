WITH sizes AS (
    SELECT 'customers' AS dimension, customer_id AS id, count(*) AS dimension_rows
    FROM $customer_rows GROUP BY id
    UNION ALL SELECT 'products', product_id, count(*) FROM $product_rows GROUP BY product_id
), sold AS (
    SELECT unnest(['customers', 'products']) AS dimension, unnest([customer_id, product_id]) AS id,
        sales
    FROM $order_lines
)
SELECT
    dimension,
    id,
    dimension_rows,
    count(*) AS line_count,
    sum(sales)::DECIMAL(20, 2) AS true_sales,
    (sum(sales) * (dimension_rows - 1))::DECIMAL(20, 2) AS overstated_by
FROM sizes JOIN sold USING (dimension, id)
WHERE dimension_rows > 1
GROUP BY dimension, id, dimension_rows
