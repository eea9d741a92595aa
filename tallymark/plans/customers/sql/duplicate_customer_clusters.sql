WITH RECURSIVE spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY lower(trim(email, ' '))) AS hub
    FROM crm_customers
    WHERE customer_id IS NOT NULL AND contains(email, '@')
), links(here, there) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM crm_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT origin, there FROM reached JOIN links ON here = customer_id WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id)
