-- uses: ranked_employees
SELECT employee_id,
       CASE WHEN earlier.place IS NULL THEN 'added' ELSE 'changed' END AS change_type,
       CASE WHEN earlier.place IS NULL THEN [] ELSE list_where(
           ['first_name', 'last_name', 'email', 'country_code', 'department', 'hire_date', 'salary_usd',
            'is_active'],
           [earlier.first_name IS DISTINCT FROM later.first_name,
            earlier.last_name IS DISTINCT FROM later.last_name,
            earlier.email IS DISTINCT FROM later.email,
            earlier.country_code IS DISTINCT FROM later.country_code,
            earlier.department IS DISTINCT FROM later.department,
            earlier.hire_date IS DISTINCT FROM later.hire_date,
            earlier.salary_usd IS DISTINCT FROM later.salary_usd,
            earlier.is_active IS DISTINCT FROM later.is_active]) END AS changed_columns,
       later.salary_usd - earlier.salary_usd AS salary_change_usd
FROM (SELECT * FROM ranked_employees WHERE place_in_table = 1 AND NOT in_full_load) AS later
LEFT JOIN (SELECT * FROM ranked_employees WHERE place_in_table = 1 AND in_full_load) AS earlier
    USING (employee_id)
WHERE change_type = 'added' OR len(changed_columns) > 0
