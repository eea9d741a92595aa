SELECT * FROM $clean_billing b
WHERE NOT EXISTS (SELECT 1 FROM crm_customers c WHERE c.customer_id = b.customer_id)
