SELECT customer_name, segment, region, total_sales, above_avg_by
FROM $customer_rows JOIN $totals_above_average USING (customer_id)
