-- uses: staged_employee_records
-- Every record of an employee, with its place among all records and among those of its own table.
SELECT *, row_number() OVER (PARTITION BY employee_id, in_full_load ORDER BY place) AS place_in_table
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY employee_id
        ORDER BY _loaded_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                 country_code DESC NULLS LAST, department DESC NULLS LAST, hire_date DESC NULLS LAST,
                 salary_usd DESC NULLS LAST, is_active DESC NULLS LAST, created_at DESC NULLS LAST) AS place
    FROM staged_employee_records
)
