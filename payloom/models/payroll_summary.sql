-- uses: int_payroll_enriched
SELECT period_year, period_month, country_code, department,
       count(DISTINCT employee_id) AS headcount,
       count(*) AS transaction_count,
       CAST(sum(gross_pay_usd) AS DECIMAL(22, 2)) AS total_gross_usd,
       CAST(sum(deductions_usd) AS DECIMAL(22, 2)) AS total_deductions_usd,
       CAST(sum(net_pay_usd) AS DECIMAL(22, 2)) AS total_net_usd,
       CAST(total_net_usd AS DOUBLE) / count(net_pay_usd) AS avg_net_pay_usd,
       min(net_pay_usd) AS min_net_pay_usd,
       max(net_pay_usd) AS max_net_pay_usd
FROM int_payroll_enriched
WHERE is_successful
GROUP BY period_year, period_month, country_code, department
