SELECT * FROM $daily_reconciliation WHERE total_customers IS NULL OR billing_total_customers IS NULL
