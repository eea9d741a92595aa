SELECT
    transaction_date AS date,
    count(*) AS billing_rows,
    count(DISTINCT customer_id) AS billing_total_customers,
    sum(amount::DECIMAL(38, 8))::DOUBLE AS billing_total_revenue,
    sum(amount::DECIMAL(38, 8))::DOUBLE / count(amount) AS billing_avg_transaction
FROM $clean_billing
WHERE status = 'completed' AND transaction_date IS NOT NULL
GROUP BY transaction_date
