-- uses: stg_employees
WITH RECURSIVE links (one, other) AS (
    SELECT a.employee_id, b.employee_id
    FROM stg_employees AS a JOIN stg_employees AS b USING (email)
    WHERE email LIKE '%@%'
    UNION
    SELECT a.employee_id, b.employee_id
    FROM stg_employees AS a
    JOIN stg_employees AS b ON lower(a.full_name) = lower(b.full_name) AND a.hire_date = b.hire_date
), reach (employee_id, reached) AS (
    SELECT employee_id, employee_id FROM stg_employees
    UNION
    SELECT employee_id, other FROM reach JOIN links ON one = reached
)
SELECT employee_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY employee_id
