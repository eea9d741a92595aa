SELECT *, 'kept' AS action FROM crm_customers ANTI JOIN crm_updates USING (customer_id)
UNION ALL
SELECT
    customer_id, name, email, signup_date, city,
    if(EXISTS (FROM crm_customers c WHERE c.customer_id = u.customer_id), 'updated', 'inserted')
FROM $newest_changes u
