SELECT
    *,
    CASE
        WHEN transaction_id IS NULL THEN 'no_id'
        WHEN row_number() OVER precedence > 1 THEN 'superseded'
        WHEN transaction_date IS NULL THEN 'no_date'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN NOT EXISTS (FROM crm_customers c WHERE c.customer_id = b.customer_id) THEN 'orphan'
        ELSE 'trusted'
    END AS verdict
FROM $clean_billing b
WINDOW precedence AS (
    PARTITION BY transaction_id
    ORDER BY received_on DESC, amount DESC, transaction_date DESC, customer_id DESC, status DESC
)
