-- uses: stg_transactions, stg_employees, stg_pay_periods
SELECT * FROM (
    SELECT transaction_id, employee_id, period_id, net_pay_usd,
           employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM stg_employees)
               AS unknown_employee,
           period_id IS NOT NULL AND period_id NOT IN (SELECT period_id FROM stg_pay_periods)
               AS unknown_period
    FROM stg_transactions
)
WHERE unknown_employee OR unknown_period
