SELECT * EXCLUDE (total_orders, total_profit) FROM $customer_sales_summary
ORDER BY total_sales NULLS LAST, customer_name, segment, region
LIMIT 10
