-- uses: ranked_transactions
WITH entries AS (
    SELECT period_id,
           max(coalesce(net_pay_usd, 0)) FILTER (in_full_load) AS net_before,
           max(coalesce(net_pay_usd, 0)) FILTER (place = 1) AS net_after
    FROM ranked_transactions
    WHERE status = 'PROCESSED' AND (place = 1 OR in_full_load AND place_in_table = 1)
    GROUP BY period_id, transaction_id
)
SELECT period_id,
       count(net_before) AS count_before,
       count(net_after) AS count_after,
       count(*) FILTER (net_before IS NULL) AS added_count,
       count(*) FILTER (net_after IS NULL) AS removed_count,
       count(*) FILTER (net_before <> net_after) AS changed_count,
       CAST(coalesce(sum(net_before), 0) AS DECIMAL(22, 2)) AS net_before_usd,
       CAST(coalesce(sum(net_after), 0) AS DECIMAL(22, 2)) AS net_after_usd,
       net_after_usd - net_before_usd AS net_change_usd
FROM entries
GROUP BY period_id
