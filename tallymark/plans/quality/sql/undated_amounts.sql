SELECT * FROM $clean_billing WHERE transaction_date IS NULL AND amount IS NOT NULL
