SELECT *, rank() OVER best AS sales_rank, dense_rank() OVER best AS sales_dense_rank
FROM (
    SELECT customer_name, segment, sum(sales)::DECIMAL(20, 2) AS total_sales
    FROM $customer_rows JOIN $order_lines USING (customer_id)
    GROUP BY customer_id, customer_name, segment
)
WINDOW best AS (ORDER BY total_sales DESC NULLS LAST)
