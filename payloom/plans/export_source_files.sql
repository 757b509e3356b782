SELECT nullif(COLUMNS(* EXCLUDE (salary_usd, is_active, created_at, _loaded_at)), '') AS "\0",
       salary_usd, is_active, nullif(created_at, '') AS created_at
FROM employees
