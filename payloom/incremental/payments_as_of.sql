-- uses: transactions_upsert, employee_history
WITH chosen AS (
    SELECT transaction_id, employee_id, processed_at, gross_pay_usd,
           (SELECT max(version) FROM employee_history AS past
            WHERE past.employee_id = payment.employee_id
              AND (valid_from <= processed_at OR version = 1 AND processed_at IS NOT NULL)) AS version
    FROM transactions_upsert AS payment
    WHERE status = 'PROCESSED'
)
SELECT chosen.*, country_code, department, salary_usd AS annual_salary_usd
FROM chosen LEFT JOIN employee_history USING (employee_id, version)
