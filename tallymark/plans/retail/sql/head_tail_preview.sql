SELECT 'head' AS side, * FROM $first_lines
UNION ALL
SELECT 'tail', * FROM $last_lines
