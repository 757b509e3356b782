-- uses: stream_file_ingest
WITH pending AS (
    SELECT transaction_id, min(_loaded_at) AS pending_since, pending_since + INTERVAL 168 HOUR AS deadline
    FROM stream_file_ingest
    WHERE status = 'PENDING'
    GROUP BY transaction_id
)
SELECT DISTINCT ON (pending.transaction_id)
       pending.transaction_id, pending_since, later._loaded_at AS settled_at,
       coalesce(lower(later.status),
                CASE WHEN deadline < (SELECT max(_loaded_at) FROM stream_file_ingest) THEN 'overdue' END,
                'open') AS outcome
FROM pending
LEFT JOIN stream_file_ingest AS later
    ON later.transaction_id = pending.transaction_id AND later.status IN ('PROCESSED', 'FAILED')
   AND later._loaded_at > pending_since AND later._loaded_at <= deadline
ORDER BY later._loaded_at, later.status DESC
