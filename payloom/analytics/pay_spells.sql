-- uses: stg_transactions, period_spans
WITH paid AS (
    SELECT employee_id, period_start, net_pay_usd,
           period_start - lag(period_start) OVER (PARTITION BY employee_id ORDER BY period_start) AS pause
    FROM stg_transactions JOIN period_spans USING (period_id)
    WHERE status = 'PROCESSED' AND employee_id IS NOT NULL AND period_id LIKE 'PP%' AND period_start IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 30) OVER (PARTITION BY employee_id ORDER BY period_start)
                  AS spell
    FROM paid
)
SELECT employee_id, CAST(spell AS INTEGER) AS spell_no,
       min(period_start) AS first_start, max(period_start) AS last_start,
       count(DISTINCT period_start) AS period_count,
       CAST(coalesce(sum(net_pay_usd), 0) AS DECIMAL(22, 2)) AS total_net_usd
FROM numbered
GROUP BY ALL
