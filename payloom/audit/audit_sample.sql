-- uses: stg_transactions
WITH amounts AS (
    SELECT transaction_id,
           CAST(sum(net_pay_usd) AS DECIMAL(22, 2)) AS amount_usd,
           CAST(sum(sum(net_pay_usd)) OVER (ORDER BY transaction_id) AS DECIMAL(22, 2)) AS running_usd
    FROM stg_transactions
    WHERE status = 'PROCESSED' AND net_pay_usd > 0
    GROUP BY transaction_id
)
SELECT *, CAST(floor(running_usd) AS BIGINT) // 250000 - CAST(floor(running_usd - amount_usd) AS BIGINT) // 250000
              AS hits
FROM amounts
WHERE hits > 0
