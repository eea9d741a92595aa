SELECT customer_id, order_id, sum(sales)::DECIMAL(20, 2) AS order_value
FROM $order_lines
GROUP BY ALL
