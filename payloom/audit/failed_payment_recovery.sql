-- uses: stg_transactions
SELECT DISTINCT ON (failure.transaction_id, failure.employee_id, failure.period_id, failure.processed_at)
       failure.transaction_id, failure.employee_id, failure.period_id, failure.processed_at AS failed_at,
       retry.transaction_id AS recovery_id, retry.processed_at AS recovered_at,
       (epoch_us(retry.processed_at) - epoch_us(failure.processed_at)) // 1000000 AS wait_seconds
FROM stg_transactions AS failure
LEFT JOIN (SELECT * FROM stg_transactions WHERE status = 'PROCESSED') AS retry
    ON retry.employee_id = failure.employee_id AND retry.period_id = failure.period_id
   AND retry.processed_at > failure.processed_at
WHERE failure.status = 'FAILED'
  AND failure.employee_id IS NOT NULL AND failure.period_id IS NOT NULL AND failure.processed_at IS NOT NULL
ORDER BY retry.processed_at, retry.transaction_id
