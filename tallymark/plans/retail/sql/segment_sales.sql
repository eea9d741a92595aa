SELECT segment, count(DISTINCT customer_id) AS customers, sum(sales)::DECIMAL(20, 2) AS total_sales
FROM $unique_key_dimensions JOIN $order_lines USING (customer_id)
GROUP BY segment
