SELECT
    customer_id,
    transaction_date,
    amount,
    count(DISTINCT transaction_id) AS transactions,
    min(transaction_id) AS first_transaction_id
FROM $completed_billing
WHERE customer_id IS NOT NULL AND amount > 0
GROUP BY ALL
HAVING transactions > 1
