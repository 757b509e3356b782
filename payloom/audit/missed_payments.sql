-- uses: stg_transactions, stg_employees, stg_pay_periods
WITH owed AS (
    SELECT DISTINCT employee_id, period_id
    FROM stg_employees JOIN stg_pay_periods AS period ON hire_date <= period_end
    WHERE is_active AND period_id LIKE 'PP%' AND pay_date < CAST(period._loaded_at AS DATE)
)
SELECT employee_id, period_id,
       count(*) FILTER (status = 'PENDING') AS pending_rows,
       count(*) FILTER (status = 'FAILED') AS failed_rows
FROM owed LEFT JOIN stg_transactions USING (employee_id, period_id)
GROUP BY employee_id, period_id
HAVING count(*) FILTER (status = 'PROCESSED') = 0
