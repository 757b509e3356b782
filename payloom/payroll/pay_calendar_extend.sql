-- uses: stg_pay_periods
WITH steps AS (
    SELECT coalesce(max(period_end) + 1, DATE '2024-01-01') AS base,
           coalesce(max(TRY_CAST(period_id[3:] AS HUGEINT)) FILTER (period_id SIMILAR TO 'PP[0-9]+'), 0)
               AS highest,
           CAST(unnest(range(12)) AS INTEGER) AS step
    FROM stg_pay_periods
)
SELECT printf('PP%04d', highest + step + 1) AS period_id,
       base + 30 * step AS period_start,
       period_start + 29 AS period_end,
       period_end + 5 AS pay_date,
       CAST(year(period_start) AS INTEGER) AS period_year,
       CAST(month(period_start) AS INTEGER) AS period_month
FROM steps
