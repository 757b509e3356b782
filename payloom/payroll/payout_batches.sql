-- uses: pay_calculation, stg_pay_periods
WITH judged AS (
    SELECT *, CASE WHEN net_pay_usd IS NULL THEN 'no_amount'
                   WHEN net_pay_usd <= 0 THEN 'nothing_to_pay'
                   WHEN pay_date IS NULL THEN 'no_pay_date'
                   WHEN row_number() OVER (
                       PARTITION BY employee_id, period_id ORDER BY CAST(transaction_id[4:] AS BIGINT)
                   ) > 1 THEN 'repeated' END AS held_reason
    FROM pay_calculation
    LEFT JOIN (SELECT period_id, min(pay_date) AS pay_date FROM stg_pay_periods GROUP BY ALL) USING (period_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY currency_code, pay_date, held_reason ORDER BY transaction_id) AS n
    FROM judged
)
SELECT currency_code, pay_date, CASE WHEN held_reason IS NULL THEN (n + 999) // 1000 END AS batch_no,
       held_reason,
       count(*) AS payment_count,
       CAST(coalesce(sum(net_pay_usd), 0) AS DECIMAL(22, 2)) AS total_net_usd,
       min(transaction_id) AS first_transaction_id,
       max(transaction_id) AS last_transaction_id
FROM numbered
GROUP BY ALL
