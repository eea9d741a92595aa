SELECT
    'crm' AS dataset,
    customer_id AS key_value,
    count(*) AS row_count,
    count(*) - 1 AS surplus_rows,
    count(DISTINCT row(name, email, signup_date, city)) AS variants
FROM crm_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'billing', transaction_id, count(*), count(*) - 1,
    count(DISTINCT row(customer_id, amount, transaction_date, status))
FROM billing_transactions GROUP BY transaction_id HAVING count(*) > 1
