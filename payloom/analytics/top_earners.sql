-- uses: int_payroll_enriched
WITH totals AS (
    SELECT country_code, period_year, employee_id, sum(net_pay_usd) AS net, count(*) AS transaction_count
    FROM int_payroll_enriched
    WHERE is_successful AND employee_id IS NOT NULL AND net_pay_usd IS NOT NULL
    GROUP BY ALL
)
SELECT country_code, period_year,
       CAST(row_number() OVER (PARTITION BY country_code, period_year ORDER BY net DESC, employee_id) AS INTEGER)
           AS place,
       employee_id, CAST(net AS DECIMAL(22, 2)) AS total_net_usd, transaction_count,
       CAST(net AS DOUBLE) / nullif(sum(net) OVER (PARTITION BY country_code, period_year), 0) AS share_of_net
FROM totals
QUALIFY place <= 10
