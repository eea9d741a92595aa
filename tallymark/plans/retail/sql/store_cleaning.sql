SELECT *, (sales::DECIMAL(20, 2) * quantity)::DECIMAL(20, 2) AS total_amount
FROM (
    SELECT DISTINCT
        order_id, order_date, customer_id, product_id, category,
        coalesce(sales, 0)::DECIMAL(10, 2) AS sales,
        coalesce(quantity, 0) AS quantity,
        coalesce(discount, 0)::DECIMAL(5, 2) AS discount,
        coalesce(profit, 0)::DECIMAL(10, 2) AS profit
    FROM store_lines
    WHERE region = 'West'
)
