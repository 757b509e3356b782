-- The transaction records of the full load and of the daily loads, staged.
-- Amounts go through text, so that their shortest decimal form is what gets cut to cents.
SELECT transaction_id, employee_id, period_id,
       CAST(nullif(CAST(gross_pay_usd AS VARCHAR), 'nan') AS DECIMAL(12, 2)) AS gross_pay_usd,
       CAST(nullif(CAST(deductions_usd AS VARCHAR), 'nan') AS DECIMAL(12, 2)) AS deductions_usd,
       CAST(nullif(CAST(net_pay_usd AS VARCHAR), 'nan') AS DECIMAL(12, 2)) AS net_pay_usd,
       upper(currency_code) AS currency_code,
       upper(status) AS status,
       CAST(processed_at AS TIMESTAMP) AS processed_at,
       _loaded_at, in_full_load
FROM (SELECT *, true AS in_full_load FROM pay_transactions UNION ALL SELECT *, false FROM transaction_loads)
WHERE transaction_id IS NOT NULL
