-- uses: stream_file_ingest, stg_employees
WITH tested AS (
    SELECT *, count(*) OVER (PARTITION BY _loaded_at, transaction_id) > 1 AS repeated,
           employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM stg_employees) AS orphaned
    FROM stream_file_ingest
), loads AS (
    SELECT _loaded_at, count(*) AS row_count FROM transaction_loads GROUP BY _loaded_at
)
SELECT _loaded_at, row_count,
       row_count - count(transaction_id) AS dropped_rows,
       count(DISTINCT transaction_id) FILTER (repeated) AS duplicate_ids,
       count(transaction_id) - count(employee_id) AS null_employee_rows,
       count(*) FILTER (orphaned) AS orphan_rows,
       count(DISTINCT status) FILTER (status NOT IN ('PROCESSED', 'PENDING', 'FAILED')) AS bad_status_values,
       count(transaction_id) - count(net_pay_usd) AS null_net_rows,
       greatest(duplicate_ids, null_employee_rows, orphan_rows, bad_status_values, null_net_rows) = 0 AS passed
FROM loads LEFT JOIN tested USING (_loaded_at)
GROUP BY _loaded_at, row_count
