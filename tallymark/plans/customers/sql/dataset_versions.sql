WITH stored AS $version_rows,
row_sets AS (
    SELECT version, customer_id, list_sort(list(DISTINCT [name, email, signup_date, city])) AS held
    FROM stored
    WHERE customer_id IS NOT NULL
    GROUP BY version, customer_id
), changed AS (
    SELECT this.version
    FROM row_sets this
    LEFT JOIN row_sets earlier
        ON earlier.version = this.version - 1 AND earlier.customer_id = this.customer_id
    WHERE this.version > 0 AND this.held IS DISTINCT FROM earlier.held
)
SELECT
    version,
    (SELECT count(*) FROM stored s WHERE s.version = v.version) AS row_count,
    (SELECT count(*) FROM row_sets s WHERE s.version = v.version) AS distinct_customers,
    (SELECT count(*) FROM changed s WHERE s.version = v.version) AS changed_customers,
    version = max(version) OVER () AS is_latest
FROM $version_numbers v
