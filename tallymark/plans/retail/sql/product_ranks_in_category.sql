SELECT *, rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST) AS rank
FROM $product_totals
