-- uses: stg_transactions, stg_pay_periods
WITH placed AS (
    SELECT period_id AS booked_period_id, net_pay_usd,
           (SELECT first(period.period_id ORDER BY period_start DESC, period.period_id)
            FROM stg_pay_periods AS period
            WHERE CAST(processed_at AS DATE) BETWEEN period_start AND period_end) AS processed_period_id
    FROM stg_transactions
    WHERE status = 'PROCESSED'
)
SELECT booked_period_id, processed_period_id, count(*) AS transaction_count,
       CAST(sum(net_pay_usd) AS DECIMAL(22, 2)) AS total_net_usd
FROM placed
GROUP BY ALL
