SELECT date_trunc('month', order_date)::DATE AS month, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM $order_cleaning
GROUP BY month
