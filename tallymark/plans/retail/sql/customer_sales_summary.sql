SELECT customer_name, segment, region, total_orders, total_sales, total_profit
FROM $customer_rows JOIN $customer_totals USING (customer_id)
