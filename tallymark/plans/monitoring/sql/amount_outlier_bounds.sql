WITH RECURSIVE kept(month, amount, row_count, rounds) AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month, amount,
        count(*) OVER (PARTITION BY month), 0
    FROM $clean_billing
    WHERE status = 'completed' AND amount IS NOT NULL AND transaction_date IS NOT NULL
    UNION ALL
    SELECT month, amount, row_count, rounds + 1
    FROM (
        SELECT
            *,
            min(amount) OVER peers < max(amount) OVER peers
                AND abs(amount - avg(amount) OVER peers) > 3 * stddev_samp(amount) OVER peers
                AS outlier
        FROM kept
        WINDOW peers AS (PARTITION BY month)
    )
    QUALIFY bool_or(outlier) OVER (PARTITION BY month) AND NOT outlier
)
SELECT
    month,
    row_count,
    row_count - count(*) AS outlier_rows,
    rounds,
    avg(amount) AS mean_amount,
    stddev_samp(amount) AS std_amount,
    min(amount) AS min_amount,
    max(amount) AS max_amount
FROM kept
GROUP BY month, row_count, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY month)
