-- uses: int_payroll_enriched
SELECT CAST(grouping(period_year, country_code, department) AS INTEGER) AS rollup_level,
       period_year, country_code, department,
       count(DISTINCT employee_id) AS headcount,
       count(*) AS transaction_count,
       CAST(sum(gross_pay_usd) AS DECIMAL(22, 2)) AS total_gross_usd,
       CAST(sum(net_pay_usd) AS DECIMAL(22, 2)) AS total_net_usd
FROM int_payroll_enriched
WHERE is_successful
GROUP BY CUBE (period_year, country_code, department)
HAVING count(*) > 0
