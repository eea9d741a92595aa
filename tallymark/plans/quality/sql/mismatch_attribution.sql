WITH payments AS (
    SELECT
        transaction_date AS date,
        amount::DECIMAL(38, 8) AS paid,
        transaction_id IS NOT NULL
            AND row_number() OVER (PARTITION BY transaction_date, transaction_id, amount) > 1
            AS repeated,
        NOT EXISTS (FROM crm_customers c WHERE c.customer_id = b.customer_id) AS orphan,
        received_on - transaction_date > 1 AS late
    FROM $clean_billing b
    WHERE status = 'completed' AND transaction_date IS NOT NULL AND amount IS NOT NULL
)
SELECT
    date,
    round(reported::DECIMAL(38, 8), 2)::DOUBLE AS reported_revenue,
    round(sum(paid), 2)::DOUBLE AS billed_revenue,
    round(sum(if(repeated, paid, 0)), 2)::DOUBLE AS repeated_revenue,
    round(sum(if(orphan, paid, 0)), 2)::DOUBLE AS orphan_revenue,
    round(sum(if(late, paid, 0)), 2)::DOUBLE AS late_revenue
FROM payments
JOIN (SELECT date, max(total_revenue) AS reported FROM $clean_analytics GROUP BY date) USING (date)
GROUP BY date, reported
HAVING abs(reported - sum(paid)::DOUBLE) > 0.02 * abs(sum(paid)::DOUBLE)
