SELECT * FROM $clean_billing WHERE status = 'completed' AND transaction_date IS NOT NULL
