WITH winners AS (
    SELECT version, customer_id, name, email, signup_date, city
    FROM $version_numbers JOIN crm_updates ON batch_no <= last_batch
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY version, customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *
FROM (SELECT unnest((SELECT list(version) FROM $version_numbers)) AS version, * FROM crm_customers)
ANTI JOIN winners USING (version, customer_id)
