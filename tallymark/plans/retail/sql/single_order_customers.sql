SELECT customer_name, segment, region, 1::BIGINT AS order_count
FROM store_lines JOIN $customer_totals USING (customer_id)
WHERE total_orders = 1
GROUP BY customer_id, customer_name, segment, region
