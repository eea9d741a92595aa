SELECT
    * EXCLUDE (number_text, number) REPLACE (number AS final_price),
    initial_price - initial_price * discount / 100 AS calculated_final_price
FROM (
    SELECT DISTINCT *, regexp_replace(final_price, '[₹,"]', '', 'g') AS number_text
    FROM $listings_without_blanks
), LATERAL $number_of_text
