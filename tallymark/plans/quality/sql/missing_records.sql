SELECT * FROM (
    SELECT
        customer_id,
        EXISTS (FROM crm_customers c WHERE c.customer_id = i.customer_id) AS in_crm,
        EXISTS (FROM billing_customers c WHERE c.customer_id = i.customer_id)
            AS in_billing_customers,
        (SELECT count(*) FROM billing_transactions t WHERE t.customer_id = i.customer_id)
            AS transaction_rows,
        (SELECT max(received_on) FROM billing_transactions t WHERE t.customer_id = i.customer_id)
            AS last_received_on
    FROM (
        SELECT customer_id FROM crm_customers
        UNION SELECT customer_id FROM billing_customers
        UNION SELECT customer_id FROM billing_transactions
    ) i
    WHERE customer_id IS NOT NULL
)
WHERE NOT (in_crm AND in_billing_customers)
