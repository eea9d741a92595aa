SELECT *, (price::DECIMAL(20, 2) * quantity)::DECIMAL(20, 2) AS total_amount FROM shop_orders
