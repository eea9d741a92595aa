WITH numbers AS $version_numbers
SELECT
    customer_id, name, email, signup_date, city,
    count(*) FILTER (version = (SELECT count(*) FROM numbers WHERE last_batch <= 2))
        AS copies_before,
    count(*) FILTER (version = (SELECT count(*) FROM numbers WHERE last_batch <= 4))
        AS copies_after
FROM $version_rows
GROUP BY customer_id, name, email, signup_date, city
HAVING copies_before <> copies_after
