-- uses: distinct_payments, stg_pay_periods
WITH months AS (
    SELECT DISTINCT ON (period_id) period_id, period_year, period_month
    FROM stg_pay_periods
    WHERE period_year IS NOT NULL AND period_month IS NOT NULL
    ORDER BY period_id, period_year, period_month
), monthly AS (
    SELECT employee_id, period_year, period_month,
           CAST(coalesce(sum(gross), 0) AS DECIMAL(22, 2)) AS gross_usd,
           CAST(coalesce(sum(deductions), 0) AS DECIMAL(22, 2)) AS deductions_usd,
           CAST(coalesce(sum(net), 0) AS DECIMAL(22, 2)) AS net_usd
    FROM distinct_payments JOIN months USING (period_id)
    GROUP BY ALL
)
SELECT *,
       CAST(sum(gross_usd) OVER so_far AS DECIMAL(22, 2)) AS ytd_gross_usd,
       CAST(sum(deductions_usd) OVER so_far AS DECIMAL(22, 2)) AS ytd_deductions_usd,
       CAST(sum(net_usd) OVER so_far AS DECIMAL(22, 2)) AS ytd_net_usd
FROM monthly
WINDOW so_far AS (PARTITION BY employee_id, period_year ORDER BY period_month)
