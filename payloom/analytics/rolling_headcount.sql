-- uses: int_payroll_enriched
WITH paid AS (
    SELECT DISTINCT country_code, period_year, period_month, employee_id,
           12 * CAST(period_year AS BIGINT) + period_month AS month_no
    FROM int_payroll_enriched
    WHERE is_successful AND employee_id IS NOT NULL AND month_no IS NOT NULL
)
SELECT shown.country_code, shown.period_year, shown.period_month,
       count(DISTINCT employee_id) FILTER (paid.month_no = shown.month_no) AS headcount,
       count(DISTINCT employee_id) FILTER (paid.month_no >= shown.month_no - 2) AS headcount_3m,
       count(DISTINCT employee_id) AS headcount_12m
FROM (SELECT DISTINCT * EXCLUDE (employee_id) FROM paid) AS shown
JOIN paid ON paid.country_code IS NOT DISTINCT FROM shown.country_code
         AND paid.month_no BETWEEN shown.month_no - 11 AND shown.month_no
GROUP BY ALL
