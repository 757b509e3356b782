-- uses: int_payroll_enriched, payout_currencies
SELECT transaction_id, employee_id, period_id, gross_pay_usd,
       (annual_salary_usd NOT BETWEEN (gross_pay_usd - 0.01) * 12 AND (gross_pay_usd + 0.01) * 12) IS TRUE
           AS wrong_gross,
       (gross_pay_usd > 0 AND deductions_usd * 100 NOT BETWEEN gross_pay_usd * 15 - 1 AND gross_pay_usd * 30 + 1)
           IS TRUE AS wrong_rate,
       (gross_pay_usd <> deductions_usd + net_pay_usd) IS TRUE AS unbalanced,
       (country_code IS NOT NULL AND currency_code <> coalesce(payout_currency, 'USD')) IS TRUE
           AS wrong_currency
FROM int_payroll_enriched LEFT JOIN payout_currencies USING (country_code)
WHERE wrong_gross OR wrong_rate OR unbalanced OR wrong_currency
