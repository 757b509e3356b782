-- uses: transactions_upsert
WITH aged AS (
    SELECT *,
           (SELECT CAST(max(_loaded_at) AS DATE) FROM (FROM pay_transactions UNION ALL FROM transaction_loads))
               - CAST(processed_at AS DATE) AS age_days
    FROM transactions_upsert
    WHERE status = 'PENDING'
)
SELECT currency_code,
       CASE WHEN age_days > 90 THEN '91+' WHEN age_days > 60 THEN '61-90' WHEN age_days > 30 THEN '31-60'
            WHEN age_days IS NOT NULL THEN '0-30' ELSE 'unknown' END AS age_band,
       count(*) AS transaction_count,
       count(DISTINCT employee_id) AS employee_count,
       CAST(coalesce(sum(net_pay_usd), 0) AS DECIMAL(22, 2)) AS pending_net_usd
FROM aged
GROUP BY ALL
