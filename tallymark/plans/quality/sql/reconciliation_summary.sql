SELECT
    count(*) AS days_compared,
    count(*) FILTER (total_customers IS NULL) AS days_missing_in_analytics,
    count(*) FILTER (billing_total_customers IS NULL) AS days_missing_in_billing,
    count(*) FILTER (mismatch_flag) AS days_with_mismatch,
    (20000 * days_with_mismatch + days_compared) // nullif(2 * days_compared, 0) / 100
        AS mismatch_rate_pct,
    round((100 * avg(revenue_diff_pct))::DECIMAL(38, 10), 2)::DOUBLE AS avg_revenue_diff_pct
FROM $daily_reconciliation
