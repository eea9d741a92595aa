SELECT *, price * 0.9 AS discount_price FROM price_list
