-- uses: staged_transaction_records, clean_employees
SELECT * EXCLUDE (in_full_load)
FROM staged_transaction_records
WHERE in_full_load
QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
    AND net_pay_usd IS NOT NULL
    AND (status IS NULL OR status IN ('PROCESSED', 'PENDING', 'FAILED'))
    AND employee_id IN (SELECT employee_id FROM clean_employees)
