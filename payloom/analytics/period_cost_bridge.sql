-- uses: stg_transactions, period_spans
WITH paid AS (
    SELECT employee_id, period_start, sum(gross_pay_usd) AS later
    FROM stg_transactions JOIN period_spans USING (period_id)
    WHERE status = 'PROCESSED'
      AND employee_id IS NOT NULL AND gross_pay_usd IS NOT NULL AND period_start IS NOT NULL
    GROUP BY ALL
), paid_before AS (
    SELECT employee_id, period_start + 30 AS period_start, later AS earlier FROM paid
)
SELECT period_start,
       CAST(sum(earlier) AS DECIMAL(22, 2)) AS previous_gross_usd,
       CAST(sum(later) AS DECIMAL(22, 2)) AS gross_usd,
       count(*) - count(earlier) AS joiner_count,
       count(*) - count(later) AS leaver_count,
       CAST(coalesce(sum(later) FILTER (earlier IS NULL), 0) AS DECIMAL(22, 2)) AS joiner_usd,
       CAST(coalesce(sum(earlier) FILTER (later IS NULL), 0) AS DECIMAL(22, 2)) AS leaver_usd,
       CAST(sum(greatest(later - earlier, 0)) AS DECIMAL(22, 2)) AS increase_usd,
       CAST(sum(greatest(earlier - later, 0)) AS DECIMAL(22, 2)) AS decrease_usd
FROM paid FULL JOIN paid_before USING (employee_id, period_start)
GROUP BY period_start
HAVING count(earlier) > 0 AND count(later) > 0
