SELECT
    date_trunc('month', order_date)::DATE AS month,
    count(*) AS row_count,
    sum(sales)::DECIMAL(20, 2) AS total_sales
FROM store_lines
GROUP BY month
