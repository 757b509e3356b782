-- A month that needs several files may have up to twice as many as stated here.
SELECT CAST(date_trunc('month', CAST(processed_at AS TIMESTAMP)) AS DATE) AS month_start,
       count(*) AS row_count,
       count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT _loaded_at) AS load_count,
       CAST(coalesce(sum(TRY_CAST(CAST(net_pay_usd AS VARCHAR) AS DECIMAL(12, 2))), 0) AS DECIMAL(22, 2))
           AS total_net_usd,
       (count(*) + 999999) // 1000000 AS file_count
FROM (FROM pay_transactions UNION ALL FROM transaction_loads)
GROUP BY ALL
