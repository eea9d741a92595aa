SELECT 'crm' AS dataset, count(*) - count(DISTINCT [customer_id]) AS surplus_rows FROM crm_customers
UNION ALL
SELECT 'billing', count(*) - count(DISTINCT [transaction_id]) FROM billing_transactions
