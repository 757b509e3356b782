-- uses: stg_transactions, stg_employees, period_spans
WITH standing AS (
    SELECT employee_id, min(hire_date) AS hired, count(*) FILTER (NOT is_active) = count(*) AS inactive
    FROM stg_employees
    GROUP BY employee_id
)
SELECT transaction_id, employee_id, period_id, net_pay_usd,
       (period_end < hired) IS TRUE AS before_hire,
       (inactive AND CAST(processed_at AS DATE) >= CAST(_loaded_at AS DATE) - 30) IS TRUE AS recent_inactive
FROM stg_transactions
JOIN standing USING (employee_id)
LEFT JOIN period_spans USING (period_id)
WHERE status = 'PROCESSED' AND (before_hire OR recent_inactive)
