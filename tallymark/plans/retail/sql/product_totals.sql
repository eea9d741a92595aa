SELECT
    product_id, product_name, category, sub_category,
    sum(sales)::DECIMAL(20, 2) AS total_sales,
    sum(profit)::DECIMAL(20, 2) AS total_profit
FROM $current_products JOIN $order_lines USING (product_id)
GROUP BY ALL
