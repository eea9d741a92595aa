SELECT id, name, age, salary AS emp_salary, salary * 0.1 AS bonus, 'staff' AS constant_col
FROM $eligible_employees
