SELECT region, customer_id, customer_name, total_sales
FROM $unique_key_dimensions JOIN $customer_totals USING (customer_id)
QUALIFY total_sales IS NOT DISTINCT FROM max(total_sales) OVER (PARTITION BY region)
