SELECT customer_id, max(order_value) AS max_order_value FROM $order_values GROUP BY ALL
