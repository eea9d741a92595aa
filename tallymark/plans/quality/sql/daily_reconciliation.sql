SELECT
    *,
    abs(total_customers - billing_total_customers) / nullif(billing_total_customers, 0)
        AS customers_diff_pct,
    abs(total_revenue - billing_total_revenue) / nullif(abs(billing_total_revenue), 0)
        AS revenue_diff_pct,
    abs(avg_transaction - billing_avg_transaction) / nullif(abs(billing_avg_transaction), 0)
        AS avg_txn_diff_pct,
    total_customers IS NULL
        OR billing_total_customers IS NULL
        OR greatest(0, customers_diff_pct, revenue_diff_pct, avg_txn_diff_pct) > 0.02
        AS mismatch_flag
FROM $aligned_days
