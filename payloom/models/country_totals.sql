-- uses: int_payroll_enriched
SELECT country_code, period_year,
       count(DISTINCT employee_id) AS total_employees,
       count(*) AS total_transactions,
       CAST(sum(gross_pay_usd) AS DECIMAL(22, 2)) AS total_gross_usd,
       CAST(sum(net_pay_usd) AS DECIMAL(22, 2)) AS total_net_usd,
       CAST(total_net_usd AS DOUBLE) / count(net_pay_usd) AS avg_net_pay_usd,
       total_gross_usd - total_net_usd AS total_deductions_usd
FROM int_payroll_enriched
WHERE is_successful
GROUP BY country_code, period_year
