SELECT 0 AS version, NULL::INTEGER AS last_batch
UNION ALL
SELECT (row_number() OVER (ORDER BY batch_no))::INTEGER, batch_no
FROM crm_updates
GROUP BY batch_no
