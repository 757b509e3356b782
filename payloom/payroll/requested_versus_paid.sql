-- uses: pay_calculation, transactions_upsert
WITH requested AS (
    SELECT employee_id, period_id, count(*) AS requests, sum(gross_pay_usd) AS gross
    FROM pay_calculation
    GROUP BY ALL
), paid AS (
    SELECT employee_id, period_id, count(*) AS payments, sum(gross_pay_usd) AS gross
    FROM transactions_upsert
    WHERE status = 'PROCESSED'
    GROUP BY ALL
)
SELECT employee_id, period_id, requests AS request_count, coalesce(payments, 0) AS payment_count,
       CAST(requested.gross AS DECIMAL(22, 2)) AS requested_gross_usd,
       CAST(coalesce(paid.gross, 0) AS DECIMAL(22, 2)) AS paid_gross_usd,
       paid_gross_usd - requested_gross_usd AS difference_usd,
       CASE WHEN payments IS NULL THEN 'unpaid'
            WHEN requested.gross IS NULL THEN 'unpriced'
            WHEN abs(difference_usd) * 100 <= requests THEN 'settled'
            WHEN difference_usd < 0 THEN 'underpaid'
            ELSE 'overpaid' END AS outcome
FROM requested
LEFT JOIN paid USING (employee_id, period_id)
