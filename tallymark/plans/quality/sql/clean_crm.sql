SELECT
    customer_id,
    name,
    CASE WHEN email NOT IN ('UNKNOWN', 'XX_CITY', 'N/A', 'NULL', '') THEN email END AS email,
    day AS signup_date,
    CASE WHEN city NOT IN ('UNKNOWN', 'XX_CITY', 'N/A', 'NULL', '') THEN city END AS city
FROM (SELECT *, signup_date AS date_text FROM crm_customers), LATERAL $date_of_text
