SELECT customer, sum(total_amount)::DECIMAL(20, 2) AS total_spend FROM $order_cleaning GROUP BY ALL
