-- uses: stg_employees, stg_transactions
WITH people AS (SELECT * EXCLUDE (_loaded_at) FROM stg_employees),
payments AS (SELECT * EXCLUDE (_loaded_at) FROM stg_transactions),
counted (model, column_name, value, row_count, version_count) AS (
    SELECT 'stg_employees', 'employee_id', employee_id, count(*), count(DISTINCT people)
    FROM people GROUP BY employee_id
    UNION ALL
    SELECT 'stg_employees', 'email', email, count(*), count(DISTINCT people)
    FROM people GROUP BY email
    UNION ALL
    SELECT 'stg_transactions', 'transaction_id', transaction_id, count(*), count(DISTINCT payments)
    FROM payments GROUP BY transaction_id
)
SELECT * FROM counted WHERE value IS NOT NULL AND row_count > 1
