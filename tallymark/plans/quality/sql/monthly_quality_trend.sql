SELECT
    date_trunc('month', received_on)::DATE AS month,
    count(*) AS row_count,
    count(*) FILTER (amount IS NULL) AS missing_amount_rows,
    count(*) FILTER (transaction_date IS NULL) AS undated_rows,
    count(*) FILTER (orphan) AS orphan_rows,
    count(*) FILTER (received_on - transaction_date > 1) AS late_rows,
    count(transaction_id) FILTER (arrival > 1) AS repeated_rows
FROM (
    SELECT
        *,
        NOT EXISTS (FROM crm_customers c WHERE c.customer_id = b.customer_id) AS orphan,
        row_number() OVER (PARTITION BY transaction_id ORDER BY received_on) AS arrival
    FROM $clean_billing b
)
GROUP BY month
