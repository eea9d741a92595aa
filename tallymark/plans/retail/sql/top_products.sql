SELECT * FROM $product_totals ORDER BY total_sales DESC NULLS LAST, product_id LIMIT 10
