WITH exports AS (
    SELECT
        date_trunc('quarter', received_on)::DATE AS quarter,
        count(*) AS row_count,
        count(*) - count(amount) AS missing_amount_rows,
        50 * missing_amount_rows <= row_count AS published,
        max(received_on) AS last_received_on,
        fsum(amount) AS total
    FROM $clean_billing
    GROUP BY quarter
)
SELECT
    attempt.* EXCLUDE (last_received_on, total),
    coalesce(live.row_count, 0) AS live_rows,
    live.last_received_on AS live_last_received_on,
    live.total AS live_amount
FROM exports attempt
ASOF LEFT JOIN (FROM exports WHERE published) live ON attempt.quarter >= live.quarter
