SELECT
    *,
    (1 + 4 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER
        AS spend_quartile
FROM $customer_total_spend
WHERE customer IS NOT NULL
