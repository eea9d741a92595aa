SELECT *, rank() OVER (PARTITION BY region ORDER BY total_sales DESC NULLS LAST) AS region_rank
FROM (
    SELECT customer_name, region, sum(sales)::DECIMAL(20, 2) AS total_sales
    FROM $customer_rows JOIN $order_lines USING (customer_id)
    GROUP BY customer_id, customer_name, region
)
