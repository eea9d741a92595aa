SELECT customer_id, name, email, signup_date, city, change_id AS last_change_id
FROM $newest_changes
UNION ALL
SELECT *, NULL FROM crm_customers ANTI JOIN crm_updates USING (customer_id)
