-- uses: delivered_lines
WITH picked AS (
    SELECT file_id, line_no, coalesce(len(fields) = len(names), false) AS well_shaped,
           fields[list_position(names, 'transaction_id')] AS id_text,
           fields[list_position(names, 'processed_at')] AS time_text,
           [fields[list_position(names, name)] FOR name IN ['gross_pay_usd', 'deductions_usd', 'net_pay_usd']]
               AS amount_texts
    FROM delivered_lines
    WHERE dataset = 'transactions'
), screened AS (
    SELECT *, CASE
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN id_text IS NULL THEN 'no_key'
        WHEN len([amount FOR amount IN amount_texts IF amount IS NOT NULL AND (
                 NOT regexp_full_match(amount, '-?\d+(\.\d+)?') OR TRY_CAST(amount AS DECIMAL(12, 2)) IS NULL
             )]) > 0 THEN 'bad_amount'
        WHEN time_text IS NOT NULL AND (
                 NOT regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                 OR TRY_CAST(time_text AS TIMESTAMP) IS NULL
             ) THEN 'bad_time'
        ELSE 'ok' END AS verdict
    FROM picked
)
SELECT file_id, line_no, verdict,
       CASE WHEN verdict = 'ok' THEN id_text END AS transaction_id,
       CASE WHEN verdict = 'ok' THEN TRY_CAST(amount_texts[3] AS DECIMAL(12, 2)) END AS net_pay_usd,
       CASE WHEN verdict = 'ok' THEN TRY_CAST(time_text AS TIMESTAMP) END AS processed_at
FROM screened
