-- uses: staged_employee_records, employee_history
WITH due AS (
    SELECT employee_id FROM employee_history WHERE is_current AND NOT is_active
    EXCEPT
    SELECT employee_id FROM (FROM pay_transactions UNION ALL FROM transaction_loads)
    WHERE CAST(processed_at AS TIMESTAMP)
          >= (SELECT CAST(max(_loaded_at) AS DATE) - 365 FROM staged_employee_records)
), flagged AS (
    SELECT *, employee_id IN (FROM due) AS erased FROM staged_employee_records
)
SELECT employee_id,
       CASE WHEN NOT erased THEN first_name END AS first_name,
       CASE WHEN NOT erased THEN last_name END AS last_name,
       CASE WHEN NOT erased THEN full_name END AS full_name,
       CASE WHEN NOT erased THEN email END AS email,
       country_code, department, hire_date, salary_usd, is_active, created_at, _loaded_at, erased
FROM flagged
