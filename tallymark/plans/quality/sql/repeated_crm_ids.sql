SELECT customer_id, count(*) AS row_count FROM crm_customers GROUP BY ALL HAVING count(*) > 1
