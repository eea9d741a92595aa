WITH usable AS MATERIALIZED (
    SELECT amount, transaction_date FROM $clean_billing
    WHERE amount IS NOT NULL AND transaction_date IS NOT NULL
), amounts AS (
    SELECT *, ((latest - transaction_date) // 90)::INTEGER AS period
    FROM (
        SELECT
            *,
            (SELECT min(transaction_date) FROM usable) AS earliest,
            (SELECT max(transaction_date) FROM usable) AS latest
        FROM usable
    )
), periods AS (
    SELECT
        period,
        latest - 90 * period - 89 AS period_start,
        latest - 90 * period AS period_end,
        count(*) AS row_count,
        sum(amount::DECIMAL(38, 8))::DOUBLE / count(*) AS mean_amount,
        stddev_samp(amount) AS std_amount
    FROM amounts
    WHERE latest - 90 * period - 89 >= earliest
    GROUP BY period, latest
)
SELECT
    p.*,
    100 * abs(p.mean_amount - q.mean_amount) / nullif(abs(q.mean_amount), 0) AS mean_shift_pct,
    100 * abs(p.std_amount - q.std_amount) / nullif(q.std_amount, 0) AS std_shift_pct,
    coalesce(mean_shift_pct > 15 OR std_shift_pct > 25, false) AS drift_flag
FROM periods p LEFT JOIN periods q ON q.period = p.period + 1
