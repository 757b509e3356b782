-- uses: staged_employee_records
SELECT * EXCLUDE (in_full_load) FROM staged_employee_records WHERE in_full_load
