SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_value DESC, order_id) AS place
FROM $order_values
