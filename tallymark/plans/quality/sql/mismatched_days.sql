SELECT * FROM $daily_reconciliation WHERE mismatch_flag
