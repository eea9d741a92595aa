SELECT customer_id, round(avg(order_value)::DECIMAL(38, 8), 2)::DECIMAL(20, 2) AS mean_order_value
FROM $order_values
GROUP BY customer_id
