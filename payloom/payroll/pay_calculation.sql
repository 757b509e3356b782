-- uses: stg_employees, payout_currencies
WITH terms AS (
    SELECT DISTINCT ON (employee_id) employee_id, country_code, CAST(salary_usd * 100 AS BIGINT) AS cents
    FROM stg_employees
    ORDER BY employee_id, salary_usd DESC NULLS LAST, country_code DESC NULLS LAST
)
SELECT printf('TXN%07d', request_no) AS transaction_id, employee_id, period_id,
       CAST(sign(cents) * ((abs(cents) + 6) // 12) * 0.01 AS DECIMAL(12, 2)) AS gross_pay_usd,
       CAST(round(gross_pay_usd * CAST(nullif(CAST(deduction_rate AS VARCHAR), 'nan') AS DECIMAL(20, 4)), 2)
            AS DECIMAL(12, 2)) AS deductions_usd,
       CAST(gross_pay_usd - deductions_usd AS DECIMAL(12, 2)) AS net_pay_usd,
       coalesce(payout_currency, 'USD') AS currency_code
FROM pay_requests
JOIN terms USING (employee_id)
LEFT JOIN payout_currencies USING (country_code)
