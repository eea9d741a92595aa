SELECT 'crm' AS dataset, count(*) AS row_count FROM crm_customers
UNION ALL SELECT 'billing', count(*) FROM billing_transactions
UNION ALL SELECT 'analytics', count(*) FROM analytics_daily
