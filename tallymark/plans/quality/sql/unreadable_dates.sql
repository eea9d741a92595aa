SELECT
    dataset,
    column_name,
    regexp_replace(date_text, '\d', '9', 'g') AS shape,
    count(*) AS row_count,
    min(date_text) AS example
FROM (
    SELECT 'crm', 'signup_date', signup_date FROM crm_customers
    UNION ALL SELECT 'billing', 'transaction_date', transaction_date FROM billing_transactions
    UNION ALL SELECT 'analytics', 'date', date FROM analytics_daily
) AS dates(dataset, column_name, date_text), LATERAL $date_of_text
WHERE date_text IS NOT NULL AND day IS NULL
GROUP BY ALL
