WITH expected AS (
    SELECT delivery_id, unnest(['employees', 'pay_periods', 'transactions']) AS dataset
    FROM (SELECT DISTINCT delivery_id FROM inbound_files)
), sized AS (
    SELECT delivery_id, dataset, count(file_id) AS file_count,
           CAST(coalesce(sum(strlen(content)), 0) AS BIGINT) AS size_bytes,
           CASE WHEN file_count = 0 THEN 'missing' WHEN size_bytes < 100 THEN 'too_small' ELSE 'ok' END
               AS verdict
    FROM expected LEFT JOIN inbound_files USING (delivery_id, dataset)
    GROUP BY delivery_id, dataset
)
SELECT *, bool_and(verdict = 'ok') OVER (PARTITION BY delivery_id) AS delivery_ok FROM sized
