SELECT * FROM $clean_crm WHERE customer_id IN (SELECT customer_id FROM billing_transactions)
