SELECT
    dataset,
    expected AS expected_columns,
    concat_ws(',', expected, nullif(extra, '')) AS actual_columns,
    '' AS missing_columns,
    extra AS extra_columns,
    extra <> '' AS drift_detected,
    silver_rows,
    null_cells
FROM (
    SELECT 'crm', 'customer_id,name,email,signup_date,city', '', count(*),
        3 * count(*) - count(email) - count(signup_date) - count(city)
    FROM $clean_crm
    UNION ALL
    SELECT 'billing', 'transaction_id,customer_id,amount,transaction_date,status', 'received_on',
        count(*), 2 * count(*) - count(amount) - count(transaction_date)
    FROM $clean_billing
    UNION ALL
    SELECT 'analytics', 'date,total_customers,total_revenue,avg_transaction', '', count(*),
        4 * count(*) - count(date) - count(total_customers) - count(total_revenue)
            - count(avg_transaction)
    FROM $clean_analytics
) AS systems(dataset, expected, extra, silver_rows, null_cells)
