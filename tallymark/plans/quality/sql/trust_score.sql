WITH periods AS $distribution_drift,
components AS (
    SELECT
        1 - (crm_missing_email + crm_missing_city + billing_missing_amount)
            / nullif(2 * crm_row_count + billing_row_count, 0) AS completeness,
        1 - (crm_duplicate_customer_ids + billing_duplicate_transaction_ids)
            / nullif(crm_row_count + billing_row_count, 0) AS uniqueness,
        1 - list_avg([
            billing_orphan_records / nullif(billing_row_count, 0),
            days_with_mismatch / nullif(days_compared, 0)
        ]) AS consistency,
        1 - list_avg([
            (SELECT avg(drift_flag::INTEGER) FROM $volume_drift WHERE baseline_mean IS NOT NULL),
            (SELECT avg(drift_flag::INTEGER) FROM periods
                WHERE period + 1 IN (SELECT period FROM periods))
        ]) AS stability
    FROM $crm_billing_comparison POSITIONAL JOIN $reconciliation_summary
)
SELECT
    *,
    100 * list_sum([0.30 * completeness, 0.20 * uniqueness, 0.35 * consistency, 0.15 * stability])
        / nullif(
            if(completeness IS NULL, 0, 0.30) + if(uniqueness IS NULL, 0, 0.20)
                + if(consistency IS NULL, 0, 0.35) + if(stability IS NULL, 0, 0.15),
            0
        ) AS trust_score
FROM components
