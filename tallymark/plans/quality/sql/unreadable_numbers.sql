SELECT
    dataset,
    column_name,
    regexp_replace(number_text, '\d', '9', 'g') AS shape,
    count(*) AS row_count,
    min(number_text) AS example
FROM (
    SELECT 'billing' AS dataset, 'amount' AS column_name, amount AS number_text
    FROM billing_transactions
    UNION ALL
    SELECT 'analytics', name, value FROM (UNPIVOT analytics_daily ON COLUMNS(* EXCLUDE date))
), LATERAL $number_of_text
WHERE number_text IS NOT NULL AND number IS NULL
GROUP BY ALL
