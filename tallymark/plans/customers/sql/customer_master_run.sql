WITH merged AS $merge_upsert,
crm AS (WITH crm_customers AS (FROM merged) FROM $crm_resolve_duplicates),
billing AS (WITH crm_customers AS (FROM billing_customers) FROM $crm_resolve_duplicates)
SELECT
    customer_id,
    coalesce(c.name, b.name) AS name,
    coalesce(c.email, b.email) AS email,
    coalesce(c.signup_date, b.signup_date) AS signup_date,
    coalesce(c.city, b.city) AS city,
    c.source_rows IS NOT NULL AS in_crm,
    b.source_rows IS NOT NULL AS in_billing,
    concat_ws(
        ',',
        if(c.name IS NULL AND b.name IS NOT NULL, 'name', NULL),
        if(c.email IS NULL AND b.email IS NOT NULL, 'email', NULL),
        if(c.signup_date IS NULL AND b.signup_date IS NOT NULL, 'signup_date', NULL),
        if(c.city IS NULL AND b.city IS NOT NULL, 'city', NULL)
    ) AS filled_fields,
    concat_ws(
        ',',
        if(c.name <> b.name, 'name', NULL),
        if(c.email <> b.email, 'email', NULL),
        if(c.signup_date <> b.signup_date, 'signup_date', NULL),
        if(c.city <> b.city, 'city', NULL)
    ) AS conflicting_fields
FROM crm c FULL JOIN billing b USING (customer_id)
