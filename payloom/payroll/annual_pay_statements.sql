-- uses: distinct_payments, stg_employees, stg_pay_periods
WITH lines AS (
    SELECT employee_id, period_year, full_name, period_id, count(*) AS payment_count,
           coalesce(sum(gross), 0) AS gross, coalesce(sum(deductions), 0) AS deductions,
           CAST(coalesce(sum(net), 0) AS DECIMAL(22, 2)) AS net
    FROM distinct_payments
    JOIN (SELECT employee_id, min(full_name) AS full_name FROM stg_employees GROUP BY ALL) USING (employee_id)
    JOIN (SELECT period_id, min(period_year) AS period_year FROM stg_pay_periods GROUP BY ALL)
        USING (period_id)
    WHERE period_year IS NOT NULL
    GROUP BY ALL
)
SELECT employee_id, period_year, full_name,
       CAST(sum(gross) AS DECIMAL(22, 2)) AS gross_usd,
       CAST(sum(deductions) AS DECIMAL(22, 2)) AS deductions_usd,
       CAST(sum(net) AS DECIMAL(22, 2)) AS net_usd,
       list({period_id: period_id, payment_count: payment_count, net_usd: net} ORDER BY period_id)
           AS period_lines
FROM lines
GROUP BY ALL
