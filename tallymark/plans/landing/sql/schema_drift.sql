SELECT
    file_name,
    dataset,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns,
    len(missing) + len(extra) > 0 AS drift_detected
FROM (
    SELECT
        *,
        [n FOR n IN expected IF NOT list_contains(header, n)] AS missing,
        [n FOR n IN header IF NOT list_contains(expected, n) AND NOT starts_with(n, '_')] AS extra
    FROM (
        SELECT
            *,
            CASE dataset
                WHEN 'crm' THEN ['customer_id', 'name', 'email', 'signup_date', 'city']
                WHEN 'billing'
                    THEN ['transaction_id', 'customer_id', 'amount', 'transaction_date', 'status']
                WHEN 'analytics'
                    THEN ['date', 'total_customers', 'total_revenue', 'avg_transaction']
                ELSE []
            END AS expected
        FROM $delivered_headers
    )
)
