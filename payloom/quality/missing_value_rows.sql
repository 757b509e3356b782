-- uses: stg_employees, stg_transactions
WITH marked (model, record_id, null_columns) AS (
    SELECT 'stg_employees', employee_id,
           list_where(['email', 'country_code', 'salary_usd'],
                      [email IS NULL, country_code IS NULL, salary_usd IS NULL])
    FROM stg_employees
    UNION ALL
    SELECT 'stg_transactions', transaction_id,
           list_where(['employee_id', 'net_pay_usd'], [employee_id IS NULL, net_pay_usd IS NULL])
    FROM stg_transactions
)
SELECT * FROM marked WHERE len(null_columns) > 0
