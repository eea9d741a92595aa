SELECT customer_id, total_orders, dense_rank() OVER (ORDER BY total_orders DESC) AS tier
FROM $customer_totals
WHERE customer_id IS NOT NULL
