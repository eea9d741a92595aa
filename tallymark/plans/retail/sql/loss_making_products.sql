SELECT * FROM $product_totals WHERE total_profit < 0
