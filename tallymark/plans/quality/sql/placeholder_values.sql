SELECT 'crm' AS dataset, column_name, shape, count(*) AS row_count, shape AS example
FROM (UNPIVOT crm_customers ON email, city INTO NAME column_name VALUE shape)
WHERE shape IN ('UNKNOWN', 'XX_CITY', 'N/A', 'NULL', '')
GROUP BY column_name, shape
