-- uses: stg_transactions
SELECT employee_id, period_id, net_pay_usd,
       count(DISTINCT transaction_id) AS payment_count,
       min(processed_at) AS first_processed_at,
       max(processed_at) AS last_processed_at,
       CAST(net_pay_usd * (payment_count - 1) AS DECIMAL(22, 2)) AS excess_usd
FROM stg_transactions
WHERE status = 'PROCESSED' AND employee_id IS NOT NULL AND period_id IS NOT NULL AND net_pay_usd > 0
GROUP BY employee_id, period_id, net_pay_usd
HAVING payment_count >= 2
