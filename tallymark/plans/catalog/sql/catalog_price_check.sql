SELECT
    product_id,
    initial_price,
    final_price,
    calculated_final_price,
    CASE
        WHEN final_price IS NULL OR calculated_final_price IS NULL THEN 'unknown'
        WHEN abs(final_price - calculated_final_price) <= 0.02 * abs(calculated_final_price)
            THEN 'matches'
        WHEN final_price = initial_price THEN 'discount_not_applied'
        ELSE 'differs'
    END AS verdict
FROM $clean_listings
