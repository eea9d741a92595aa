SELECT id, name, age, salary FROM employees
