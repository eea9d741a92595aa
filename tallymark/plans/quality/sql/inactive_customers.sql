SELECT customer_id FROM crm_customers c
WHERE NOT EXISTS (SELECT 1 FROM billing_transactions b WHERE b.customer_id = c.customer_id)
