-- uses: stg_transactions, stg_employees
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY hire_quarter) AS cohort_size
    FROM (SELECT employee_id, CAST(date_trunc('quarter', min(hire_date)) AS DATE) AS hire_quarter
          FROM stg_employees GROUP BY employee_id)
), paid AS (
    SELECT employee_id, CAST(date_trunc('quarter', processed_at) AS DATE) AS paid_quarter
    FROM stg_transactions
    WHERE status = 'PROCESSED'
)
SELECT hire_quarter, paid_quarter,
       CAST(date_diff('quarter', hire_quarter, paid_quarter) AS INTEGER) AS quarters_since_hire,
       cohort_size,
       count(DISTINCT employee_id) AS paid_employees,
       paid_employees / cohort_size AS retention
FROM members JOIN paid USING (employee_id)
WHERE paid_quarter >= hire_quarter
GROUP BY hire_quarter, paid_quarter, cohort_size
