-- uses: int_payroll_enriched
SELECT country_code, pay_date,
       count(*) AS transaction_count,
       count(*) FILTER (delay > 0) AS late_count,
       count(DISTINCT employee_id) FILTER (delay > 0) AS late_employees,
       (transaction_count - late_count) / transaction_count AS on_time_rate,
       avg(delay) FILTER (delay > 0) AS avg_days_late,
       CAST(max(delay) FILTER (delay > 0) AS INTEGER) AS max_days_late
FROM (SELECT *, CAST(processed_at AS DATE) - pay_date AS delay FROM int_payroll_enriched)
WHERE is_successful AND delay IS NOT NULL
GROUP BY country_code, pay_date
