-- uses: timely_transactions
WITH marked AS (
    SELECT *, processed_at > INTERVAL 30 MINUTE
                  + lag(processed_at) OVER (PARTITION BY currency_code ORDER BY processed_at) AS after_pause
    FROM timely_transactions
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY currency_code ORDER BY processed_at) AS run_no
    FROM marked
)
SELECT currency_code, min(processed_at) AS run_start, max(processed_at) AS run_end,
       count(*) AS transaction_count,
       count(*) FILTER (status = 'FAILED') AS failed_count,
       CAST(coalesce(sum(net_pay_usd) FILTER (status = 'PROCESSED'), 0) AS DECIMAL(22, 2)) AS processed_net_usd
FROM numbered
GROUP BY currency_code, run_no
