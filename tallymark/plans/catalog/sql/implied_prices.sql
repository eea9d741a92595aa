SELECT
    product_id, initial_price, discount,
    initial_price - initial_price * discount / 100 AS calculated_final_price
FROM product_listings
