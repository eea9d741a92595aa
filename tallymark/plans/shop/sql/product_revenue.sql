SELECT product, sum(total_amount)::DECIMAL(20, 2) AS revenue FROM $order_cleaning GROUP BY ALL
