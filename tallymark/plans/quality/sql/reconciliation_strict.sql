WITH reported AS (
    SELECT *, count(*) OVER (PARTITION BY date) AS versions
    FROM (SELECT DISTINCT * FROM $clean_analytics WHERE date IS NOT NULL)
)
SELECT DISTINCT
    date,
    coalesce(b.billing_rows, 0) AS billing_rows,
    coalesce(versions, 0) AS reports,
    CASE
        WHEN versions IS NULL THEN 'missing_in_analytics'
        WHEN b.billing_rows IS NULL THEN 'missing_in_billing'
        WHEN versions > 1 THEN 'conflicting_reports'
        WHEN total_customers + total_revenue + avg_transaction + billing_total_revenue IS NULL
            THEN 'incomplete'
        WHEN abs(total_customers - billing_total_customers) > 0.02 * billing_total_customers
            OR abs(total_revenue - billing_total_revenue) > 0.02 * abs(billing_total_revenue)
            OR abs(avg_transaction - billing_avg_transaction) > 0.02 * abs(billing_avg_transaction)
            THEN 'mismatch'
        ELSE 'ok'
    END AS verdict
FROM reported FULL JOIN $daily_billing_kpis b USING (date)
