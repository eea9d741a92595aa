SELECT * REPLACE (coalesce(quantity, 0) AS quantity, coalesce(price, 0)::DECIMAL(10, 2) AS price)
FROM shop_orders
