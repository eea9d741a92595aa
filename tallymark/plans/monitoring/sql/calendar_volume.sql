WITH counts AS (SELECT transaction_date AS date, count(*) AS n FROM $clean_billing GROUP BY ALL)
SELECT date, coalesce(n, 0) AS row_count
FROM (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM counts
)
LEFT JOIN counts USING (date)
