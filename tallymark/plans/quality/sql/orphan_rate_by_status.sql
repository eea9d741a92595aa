SELECT *, (20000 * orphan_rows + row_count) // (2 * row_count) / 100 AS orphan_pct
FROM (
    SELECT
        status,
        count(*) AS row_count,
        (SELECT count(*) FROM $orphan_records o WHERE o.status IS NOT DISTINCT FROM t.status)
            AS orphan_rows
    FROM billing_transactions t
    GROUP BY status
)
