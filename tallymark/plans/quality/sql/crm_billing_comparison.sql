SELECT
    * EXCLUDE (crm_customers_with_no_transactions, emails, cities, amounts),
    (20000 * billing_orphan_records + billing_row_count) // nullif(2 * billing_row_count, 0) / 100
        AS billing_orphan_pct,
    crm_customers_with_no_transactions,
    crm_row_count - emails AS crm_missing_email,
    crm_row_count - cities AS crm_missing_city,
    billing_row_count - amounts AS billing_missing_amount
FROM (
    SELECT
        (SELECT count(*) FROM crm_customers) AS crm_row_count,
        (SELECT count(*) FROM billing_transactions) AS billing_row_count,
        (SELECT count(*) - count(DISTINCT [customer_id]) FROM crm_customers)
            AS crm_duplicate_customer_ids,
        (SELECT count(*) - count(DISTINCT [transaction_id]) FROM billing_transactions)
            AS billing_duplicate_transaction_ids,
        (SELECT count(*) FROM $orphan_records) AS billing_orphan_records,
        (SELECT count(*) FROM $inactive_customers) AS crm_customers_with_no_transactions,
        (SELECT count(email) FROM $clean_crm) AS emails,
        (SELECT count(city) FROM $clean_crm) AS cities,
        (SELECT count(amount) FROM $clean_billing) AS amounts
)
