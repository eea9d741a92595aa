SELECT * FROM employees WHERE age > 25
