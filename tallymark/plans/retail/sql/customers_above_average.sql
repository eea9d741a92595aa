SELECT customer_id, customer_name, segment, region
FROM $customer_rows SEMI JOIN $totals_above_average USING (customer_id)
