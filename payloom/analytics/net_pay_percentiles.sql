-- uses: int_payroll_enriched
SELECT period_year, country_code, department, count(*) AS transaction_count,
       quantile_cont(net, 0.10) AS p10_usd, quantile_cont(net, 0.25) AS p25_usd,
       quantile_cont(net, 0.50) AS p50_usd, quantile_cont(net, 0.75) AS p75_usd,
       quantile_cont(net, 0.90) AS p90_usd
FROM (SELECT *, CAST(net_pay_usd AS DOUBLE) AS net FROM int_payroll_enriched)
WHERE is_successful AND net IS NOT NULL
GROUP BY ALL
