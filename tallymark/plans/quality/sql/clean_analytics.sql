SELECT
    (SELECT day FROM (SELECT a.date AS date_text), LATERAL $date_of_text) AS date,
    CASE WHEN regexp_full_match(a.total_customers, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN try_cast(a.total_customers AS INTEGER) END AS total_customers,
    (SELECT number FROM (SELECT a.total_revenue AS number_text), LATERAL $number_of_text)
        AS total_revenue,
    (SELECT number FROM (SELECT a.avg_transaction AS number_text), LATERAL $number_of_text)
        AS avg_transaction
FROM analytics_daily a
