SELECT *, count(*) OVER (PARTITION BY customer_id) AS source_rows
FROM $clean_crm
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY list_count([name, email, signup_date::VARCHAR, city]) DESC,
        signup_date DESC, name, email, city
) = 1
