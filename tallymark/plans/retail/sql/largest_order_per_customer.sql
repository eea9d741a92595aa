SELECT customer_name, region, max_order_value
FROM $customer_rows JOIN $largest_order_values USING (customer_id)
ORDER BY max_order_value DESC NULLS LAST, customer_name, region
LIMIT 20
