SELECT * FROM $daily_reconciliation
