-- uses: stg_transactions
WITH matched AS (
    SELECT status, gross_pay_usd,
           (SELECT count(*) FROM employees WHERE employee_id = payment.employee_id) AS employee_matches,
           (SELECT count(*) FROM pay_periods WHERE period_id = payment.period_id) AS period_matches
    FROM stg_transactions AS payment
)
SELECT employee_matches, period_matches,
       count(*) AS transaction_rows,
       CAST(sum(factor) AS BIGINT) AS enriched_rows,
       CAST(coalesce(sum(gross_pay_usd * (factor - 1)) FILTER (status = 'PROCESSED'), 0) AS DECIMAL(22, 2))
           AS overstated_gross_usd
FROM (SELECT *, greatest(employee_matches, 1) * greatest(period_matches, 1) AS factor FROM matched)
GROUP BY employee_matches, period_matches
