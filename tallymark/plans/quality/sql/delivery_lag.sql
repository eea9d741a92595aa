SELECT * EXCLUDE n, (20000 * rows_by_then + n) // (2 * n) / 100 AS delivered_pct
FROM (
    SELECT
        (received_on - transaction_date)::INTEGER AS lag_days,
        count(*) AS row_count,
        (sum(count(*)) OVER (ORDER BY lag_days))::BIGINT AS rows_by_then,
        sum(count(*)) OVER () AS n
    FROM $clean_billing
    WHERE transaction_date IS NOT NULL
    GROUP BY lag_days
)
