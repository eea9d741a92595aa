SELECT
    date,
    unnest(['total_customers', 'total_revenue', 'avg_transaction']) AS figure,
    unnest([total_customers, total_revenue, avg_transaction]) AS reported,
    unnest([billing_total_customers, billing_total_revenue, billing_avg_transaction]) AS billed,
    unnest([customers_diff_pct, revenue_diff_pct, avg_txn_diff_pct]) AS difference
FROM $daily_reconciliation
