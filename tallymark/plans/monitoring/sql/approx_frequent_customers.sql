SELECT customer_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM billing_transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY estimated_rows >= 0.005 * total_rows
