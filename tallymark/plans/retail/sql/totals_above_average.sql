-- Works in cents times the number of totals, where nothing has to be divided.
SELECT
    customer_id,
    total_sales,
    ((2 * excess + n) // (2 * n) * 0.01)::DECIMAL(20, 2) AS above_avg_by
FROM (
    SELECT
        *,
        count(total_sales) OVER () AS n,
        (100 * (total_sales * n - sum(total_sales) OVER ()))::BIGINT AS excess
    FROM $customer_totals
)
WHERE excess > 0
