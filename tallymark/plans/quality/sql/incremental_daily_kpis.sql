SELECT * EXCLUDE billing_rows
FROM $daily_billing_kpis
JOIN (
    SELECT
        transaction_date AS date,
        count(*) FILTER (received_on - transaction_date > 1) AS late_rows,
        max(received_on) AS last_received_on
    FROM $clean_billing
    WHERE status = 'completed'
    GROUP BY transaction_date
) USING (date)
