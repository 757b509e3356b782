-- uses: int_payroll_enriched
SELECT pay_date, currency_code,
       count(*) AS transaction_count,
       count(*) FILTER (status = 'PROCESSED') AS processed_count,
       count(*) FILTER (status = 'PENDING') AS pending_count,
       count(*) FILTER (status = 'FAILED') AS failed_count,
       transaction_count - processed_count - pending_count - failed_count AS other_count,
       CAST(coalesce(sum(net_pay_usd) FILTER (status = 'PROCESSED'), 0) AS DECIMAL(22, 2)) AS processed_net_usd,
       CAST(coalesce(sum(net_pay_usd) FILTER (status = 'PENDING'), 0) AS DECIMAL(22, 2)) AS pending_net_usd,
       CAST(coalesce(sum(net_pay_usd) FILTER (status = 'FAILED'), 0) AS DECIMAL(22, 2)) AS failed_net_usd,
       processed_count / transaction_count AS success_rate
FROM int_payroll_enriched
GROUP BY pay_date, currency_code
