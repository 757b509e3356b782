-- uses: timely_transactions
SELECT date_trunc('hour', processed_at) - to_hours(hours_back) AS window_start,
       window_start + INTERVAL 6 HOUR AS window_end,
       currency_code,
       count(*) AS transaction_count,
       count(*) FILTER (status = 'FAILED') AS failed_count,
       CAST(coalesce(sum(net_pay_usd) FILTER (status = 'FAILED'), 0) AS DECIMAL(22, 2)) AS failed_net_usd,
       failed_count / transaction_count AS failure_rate
FROM (SELECT *, unnest(range(6)) AS hours_back FROM timely_transactions)
GROUP BY window_start, currency_code
