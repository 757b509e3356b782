-- uses: stg_transactions
WITH centred AS (
    SELECT transaction_id, employee_id, net_pay_usd,
           median(CAST(net_pay_usd AS DECIMAL(16, 4))) OVER (PARTITION BY employee_id) AS middle
    FROM stg_transactions
    WHERE status = 'PROCESSED' AND employee_id IS NOT NULL AND net_pay_usd IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY employee_id) >= 5
)
SELECT transaction_id, employee_id, net_pay_usd,
       CAST(middle AS DECIMAL(13, 3)) AS median_net_usd,
       CAST(median(abs(net_pay_usd - middle)) OVER (PARTITION BY employee_id) AS DECIMAL(15, 4))
           AS median_deviation_usd
FROM centred
QUALIFY abs(net_pay_usd - middle) > 5 * median_deviation_usd
