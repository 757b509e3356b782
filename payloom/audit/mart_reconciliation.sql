-- uses: payroll_summary, country_totals
WITH monthly AS (
    SELECT (country_code, period_year) AS place, sum(total_deductions_usd) AS deducted, sum(headcount) AS heads
    FROM payroll_summary
    GROUP BY ALL
), causes AS (
    SELECT (country_code, period_year) AS place,
           count(*) - count(gross_pay_usd - deductions_usd - net_pay_usd) AS incomplete_rows,
           count(*) FILTER (gross_pay_usd - deductions_usd <> net_pay_usd) AS unbalanced_rows
    FROM int_payroll_enriched
    WHERE is_successful
    GROUP BY ALL
)
SELECT country_code, period_year,
       CAST(deducted AS DECIMAL(22, 2)) AS summary_deductions_usd,
       total_deductions_usd AS derived_deductions_usd,
       derived_deductions_usd - summary_deductions_usd AS gap_usd,
       CAST(heads AS BIGINT) AS summed_headcount,
       total_employees, incomplete_rows, unbalanced_rows
FROM (SELECT *, (country_code, period_year) AS place FROM country_totals)
JOIN monthly USING (place)
JOIN causes USING (place)
