-- uses: payroll_summary, country_totals
SELECT 'stg_employees' AS model, 'view' AS kind, count(*) AS row_count, 12 AS column_count FROM stg_employees
UNION ALL SELECT 'stg_pay_periods', 'view', count(*), 7 FROM stg_pay_periods
UNION ALL SELECT 'stg_transactions', 'view', count(*), 10 FROM stg_transactions
UNION ALL SELECT 'int_payroll_enriched', 'table', count(*), 17 FROM int_payroll_enriched
UNION ALL SELECT 'payroll_summary', 'table', count(*), 12 FROM payroll_summary
UNION ALL SELECT 'country_totals', 'table', count(*), 8 FROM country_totals
