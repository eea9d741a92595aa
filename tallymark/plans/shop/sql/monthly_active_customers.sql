SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer) AS active_customers
FROM shop_orders
GROUP BY ALL
