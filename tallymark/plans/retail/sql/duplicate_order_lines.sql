SELECT
    order_id,
    product_id,
    sales,
    count(*) AS row_count,
    count(DISTINCT row_id) AS distinct_row_ids,
    min(row_id) AS first_row_id,
    (sum(sales) - sales)::DECIMAL(20, 2) AS surplus_sales
FROM store_lines
GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, product_id,
    sales, quantity, discount, profit
HAVING count(*) > 1
