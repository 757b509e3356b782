-- uses: stg_transactions
SELECT period_id, employee_id,
       CAST(sum(count(*)) OVER (PARTITION BY period_id) AS BIGINT) AS period_rows,
       count(*) AS approx_rows
FROM stg_transactions
WHERE period_id IS NOT NULL AND employee_id IS NOT NULL
GROUP BY period_id, employee_id
QUALIFY approx_rows * 100 > period_rows
