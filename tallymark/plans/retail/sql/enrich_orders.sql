SELECT
    order_id, order_date, customer_id, product_id, sales, quantity,
    customer_name, segment, region, product_name, category,
    (sales::DECIMAL(20, 2) * quantity)::DECIMAL(20, 2) AS total_amount,
    (ship_date - order_date)::INTEGER AS ship_days
FROM $order_lines
JOIN $unique_key_dimensions USING (customer_id)
JOIN $current_products USING (product_id)
