-- uses: stg_employees, stg_pay_periods
WITH marked AS (
    SELECT request_no, employee_id, period_id,
           CAST(nullif(CAST(deduction_rate AS VARCHAR), 'nan') AS DECIMAL(20, 4)) AS rate,
           (employee_id IN (SELECT employee_id FROM stg_employees)) IS TRUE AS known,
           employee_id IN (SELECT employee_id FROM stg_employees WHERE salary_usd IS NOT NULL) AS salaried,
           employee_id IN (SELECT employee_id FROM stg_employees WHERE is_active IS NOT FALSE) AS employed,
           (period_id IN (SELECT period_id FROM stg_pay_periods)) IS TRUE AS in_calendar,
           row_number() OVER (PARTITION BY employee_id, period_id ORDER BY request_no) AS turn
    FROM pay_requests
)
SELECT request_no, employee_id, period_id,
       list_where(
           ['unknown_employee', 'no_salary', 'inactive_employee', 'unknown_period', 'bad_rate', 'repeated'],
           [NOT known, known AND NOT salaried, known AND NOT employed, NOT in_calendar,
            (rate BETWEEN 0.15 AND 0.30) IS NOT TRUE,
            turn > 1 AND employee_id IS NOT NULL AND period_id IS NOT NULL]) AS problems
FROM marked
WHERE len(problems) > 0
