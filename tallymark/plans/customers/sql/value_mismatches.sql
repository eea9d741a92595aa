WITH crm AS $clean_crm,
billing AS (WITH crm_customers AS (FROM billing_customers) FROM $clean_crm)
SELECT DISTINCT * FROM (
    SELECT
        customer_id,
        unnest(['name', 'email', 'signup_date', 'city']) AS field_name,
        unnest([c.name, c.email, c.signup_date::VARCHAR, c.city]) AS crm_value,
        unnest([b.name, b.email, b.signup_date::VARCHAR, b.city]) AS billing_value
    FROM crm c JOIN billing b USING (customer_id)
)
WHERE crm_value IS DISTINCT FROM billing_value
