SELECT
    customer_id,
    count(DISTINCT order_id) AS total_orders,
    sum(sales)::DECIMAL(20, 2) AS total_sales,
    sum(profit)::DECIMAL(20, 2) AS total_profit
FROM $order_lines
GROUP BY ALL
