SELECT * FROM employees WHERE COLUMNS(*)::VARCHAR <> '' AND NOT isnan(salary)
