-- uses: staged_employee_records, payout_currencies
SELECT * EXCLUDE (in_full_load)
FROM staged_employee_records
WHERE in_full_load
QUALIFY count(*) OVER (PARTITION BY employee_id) = 1
    AND count(*) OVER (PARTITION BY email) = 1
    AND email IS NOT NULL AND salary_usd IS NOT NULL
    AND country_code IN (SELECT country_code FROM payout_currencies)
