SELECT category, product_id, sum(sales)::DECIMAL(20, 2) AS total_sales
FROM $product_rows JOIN $order_lines USING (product_id)
GROUP BY category, product_id
QUALIFY total_sales IS NOT DISTINCT FROM max(total_sales) OVER (PARTITION BY category)
