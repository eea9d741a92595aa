SELECT DISTINCT
    transaction_id,
    first_value(received_on) OVER records AS first_received_on,
    last_value(received_on) OVER records AS current_received_on,
    first_value(amount) OVER records AS first_amount,
    last_value(amount) OVER records AS current_amount,
    first_value(status) OVER records AS first_status,
    last_value(status) OVER records AS current_status
FROM $clean_billing
WHERE transaction_id IS NOT NULL
WINDOW records AS (
    PARTITION BY transaction_id
    ORDER BY received_on, amount NULLS FIRST, transaction_date NULLS FIRST,
        customer_id NULLS FIRST, status NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY first_amount IS DISTINCT FROM current_amount OR first_status IS DISTINCT FROM current_status
