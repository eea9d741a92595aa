SELECT DISTINCT item AS product, category, price, price * 0.9 AS discount_price
FROM price_list
WHERE item <> '' AND category <> '' AND NOT isnan(price)
