SELECT customer_id, order_id, order_date, sales, row_number() OVER by_sales AS order_rank
FROM $order_lines
WINDOW by_sales AS (PARTITION BY customer_id ORDER BY sales DESC NULLS LAST, order_id, order_date)
