-- uses: stg_transactions
SELECT DISTINCT transaction_id, employee_id, period_id,
       gross_pay_usd AS gross, deductions_usd AS deductions, net_pay_usd AS net
FROM stg_transactions
WHERE status = 'PROCESSED' AND employee_id IS NOT NULL
