-- uses: staged_transaction_records
WITH per_load AS (
    SELECT DISTINCT ON (transaction_id, _loaded_at) transaction_id, _loaded_at, status
    FROM staged_transaction_records
    ORDER BY processed_at DESC NULLS LAST, status DESC NULLS LAST
), steps AS (
    SELECT transaction_id, status AS from_status, lead(status) OVER in_order AS to_status,
           CAST(lead(_loaded_at) OVER in_order AS DATE) - CAST(_loaded_at AS DATE) AS waited
    FROM per_load
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY _loaded_at)
)
SELECT from_status, to_status, count(*) AS transition_count,
       count(DISTINCT transaction_id) AS transaction_count,
       avg(waited) AS avg_days, CAST(max(waited) AS INTEGER) AS max_days
FROM steps
WHERE waited IS NOT NULL
GROUP BY from_status, to_status
