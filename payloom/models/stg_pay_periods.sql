SELECT * REPLACE (
    CAST(period_start AS DATE) AS period_start,
    CAST(period_end AS DATE) AS period_end,
    CAST(pay_date AS DATE) AS pay_date,
    CAST(period_year AS INTEGER) AS period_year,
    CAST(period_month AS INTEGER) AS period_month)
FROM pay_periods
WHERE period_id IS NOT NULL
