-- uses: stg_employees, stg_transactions
SELECT 'stg_employees' AS model, 'country_code' AS column_name, country_code AS value, count(*) AS row_count
FROM stg_employees
WHERE country_code NOT IN ('NG', 'US', 'GB', 'CA', 'DE', 'FR', 'IN', 'BR', 'ZA', 'AU')
GROUP BY country_code
UNION ALL
SELECT 'stg_transactions', 'status', status, count(*)
FROM stg_transactions
WHERE status NOT IN ('PROCESSED', 'PENDING', 'FAILED')
GROUP BY status
