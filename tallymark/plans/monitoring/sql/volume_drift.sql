SELECT
    *,
    (row_count - baseline_mean) / nullif(baseline_std, 0) AS z_score,
    coalesce(abs(z_score) > 3, row_count <> baseline_mean, false) AS drift_flag
FROM (
    SELECT
        *,
        CASE WHEN count(*) OVER past = 30 THEN avg(row_count) OVER past END AS baseline_mean,
        CASE WHEN count(*) OVER past = 30 THEN stddev_samp(row_count) OVER past END AS baseline_std
    FROM $calendar_volume
    WINDOW past AS (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
