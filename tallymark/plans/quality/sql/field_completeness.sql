WITH raw AS (
    SELECT 'crm' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM crm_customers
    UNION ALL BY NAME
    SELECT 'billing' AS dataset, count(*) AS row_count, count(COLUMNS(* EXCLUDE received_on))
    FROM billing_transactions
    UNION ALL BY NAME
    SELECT 'analytics' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM analytics_daily
), cleaned AS (
    SELECT 'crm' AS dataset, count(COLUMNS(*)) FROM $clean_crm
    UNION ALL BY NAME
    SELECT 'billing' AS dataset, count(COLUMNS(*)) FROM $clean_billing
    UNION ALL BY NAME
    SELECT 'analytics' AS dataset, count(COLUMNS(*)) FROM $clean_analytics
)
SELECT
    dataset,
    column_name,
    row_count,
    row_count - r.filled AS raw_nulls,
    row_count - c.filled AS clean_nulls,
    (20000 * c.filled + row_count) // nullif(2 * row_count, 0) / 100 AS complete_pct
FROM (UNPIVOT raw ON COLUMNS(* EXCLUDE (dataset, row_count)) INTO NAME column_name VALUE filled) r
JOIN (UNPIVOT cleaned ON COLUMNS(* EXCLUDE dataset) INTO NAME column_name VALUE filled) c
    USING (dataset, column_name)
