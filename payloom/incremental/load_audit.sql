WITH marked AS (
    SELECT *,
           CAST(_loaded_at AS DATE) - CAST(CAST(processed_at AS TIMESTAMP) AS DATE) AS delay,
           _loaded_at = min(_loaded_at) OVER (PARTITION BY transaction_id)
               AND NOT EXISTS (FROM pay_transactions AS known WHERE known.transaction_id = loaded.transaction_id)
               AS is_new
    FROM transaction_loads AS loaded
)
SELECT _loaded_at,
       count(*) AS row_count,
       count(*) - count(transaction_id) AS null_id_rows,
       count(DISTINCT transaction_id) AS distinct_ids,
       count(DISTINCT transaction_id) FILTER (is_new) AS new_ids,
       count(*) FILTER (delay > 7) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM marked
GROUP BY _loaded_at
