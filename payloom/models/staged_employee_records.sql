-- The employee records of the full load and of the daily loads, staged.
-- Amounts go through text, so that their shortest decimal form is what gets cut to cents.
SELECT employee_id, first_name, last_name,
       CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL
            THEN concat_ws(' ', first_name, last_name) END AS full_name,
       lower(email) AS email,
       upper(country_code) AS country_code,
       department,
       CAST(hire_date AS DATE) AS hire_date,
       CAST(nullif(CAST(salary_usd AS VARCHAR), 'nan') AS DECIMAL(12, 2)) AS salary_usd,
       is_active,
       CAST(created_at AS TIMESTAMP) AS created_at,
       _loaded_at, in_full_load
FROM (SELECT *, true AS in_full_load FROM employees UNION ALL SELECT *, false FROM employee_loads)
WHERE employee_id IS NOT NULL
