SELECT
    sales_rank, customer_name, segment, region,
    total_orders, total_sales, total_profit, sales_dense_rank
FROM $unique_key_dimensions
JOIN (
    SELECT *, rank() OVER best AS sales_rank, dense_rank() OVER best AS sales_dense_rank
    FROM $customer_totals
    WINDOW best AS (ORDER BY total_sales DESC NULLS LAST)
) USING (customer_id)
