SELECT
    customer_list,
    crm_row_count AS row_count,
    crm_duplicate_customer_ids AS duplicate_customer_ids,
    billing_orphan_records AS orphan_records,
    crm_customers_with_no_transactions AS customers_with_no_transactions,
    crm_missing_email AS missing_email,
    crm_missing_city AS missing_city,
    billing_orphan_pct AS orphan_pct
FROM (
    SELECT 'crm' AS customer_list, * FROM $crm_billing_comparison
    UNION ALL
    (WITH crm_customers AS (FROM billing_customers) SELECT 'billing', * FROM $crm_billing_comparison)
)
