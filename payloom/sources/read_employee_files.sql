-- uses: delivered_lines
SELECT file_id,
       fields[list_position(names, 'employee_id')] AS employee_id,
       fields[list_position(names, 'first_name')] AS first_name,
       fields[list_position(names, 'last_name')] AS last_name,
       fields[list_position(names, 'email')] AS email,
       fields[list_position(names, 'country_code')] AS country_code,
       fields[list_position(names, 'department')] AS department,
       CAST(fields[list_position(names, 'hire_date')] AS DATE) AS hire_date,
       CAST(fields[list_position(names, 'salary_usd')] AS DECIMAL(12, 2)) AS salary_usd,
       lower(fields[list_position(names, 'is_active')]) IN ('true', 't', 'yes', 'y', 'on', '1') AS is_active,
       CAST(fields[list_position(names, 'created_at')] AS TIMESTAMP) AS created_at
FROM delivered_lines
WHERE dataset = 'employees'
