-- uses: stg_pay_periods
WITH flagged AS (
    SELECT period_id,
           count(*) OVER (PARTITION BY period_id) > 1 AS duplicate_id,
           period_start IS NULL OR period_end IS NULL OR pay_date IS NULL
               OR period_year IS NULL OR period_month IS NULL AS missing_value,
           period_end <> period_start + 29 AS wrong_length,
           pay_date <> period_end + 5 AS wrong_pay_date,
           period_year <> year(period_start) OR period_month <> month(period_start) AS wrong_label,
           EXISTS (FROM stg_pay_periods AS other
                   WHERE other.period_id <> own.period_id
                     AND own.period_start <= own.period_end AND other.period_start <= other.period_end
                     AND own.period_start <= other.period_end AND other.period_start <= own.period_end
           ) AS overlap,
           NOT EXISTS (FROM stg_pay_periods AS other
                       WHERE own.period_end + 1 BETWEEN other.period_start AND other.period_end)
               AND EXISTS (FROM stg_pay_periods AS other WHERE other.period_start > own.period_end + 1)
               AS gap_after
    FROM stg_pay_periods AS own
)
SELECT DISTINCT period_id, issue
FROM (UNPIVOT flagged ON COLUMNS(* EXCLUDE period_id) INTO NAME issue VALUE shown)
WHERE shown
