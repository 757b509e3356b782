-- uses: stg_transactions, stg_employees, stg_pay_periods
SELECT transaction_id, employee_id, full_name, country_code, department, salary_usd AS annual_salary_usd,
       period_id, period_year, period_month, pay_date,
       gross_pay_usd, deductions_usd, net_pay_usd, currency_code, status, processed_at,
       status IS NOT DISTINCT FROM 'PROCESSED' AS is_successful
FROM stg_transactions
LEFT JOIN stg_employees USING (employee_id)
LEFT JOIN stg_pay_periods USING (period_id)
