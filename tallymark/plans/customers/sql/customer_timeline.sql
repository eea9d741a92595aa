SELECT
    customer_id, name, email, signup_date, city,
    row_number() OVER in_time AS revision,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to
FROM (SELECT DISTINCT * FROM crm_updates WHERE customer_id IS NOT NULL)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
