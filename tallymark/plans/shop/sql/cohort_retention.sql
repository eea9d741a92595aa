WITH members AS (
    SELECT
        customer,
        date_trunc('month', min(order_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_orders
    WHERE customer IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    count(DISTINCT customer) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention
FROM shop_orders JOIN members USING (customer)
WHERE order_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
