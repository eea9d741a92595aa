SELECT *, rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS rank FROM $product_totals
