-- uses: employee_history
SELECT *, CAST(NULL AS VARCHAR) AS full_name FROM employee_history WHERE is_current
