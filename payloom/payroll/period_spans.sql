-- uses: stg_pay_periods
SELECT period_id, min(period_start) AS period_start, max(period_end) AS period_end
FROM stg_pay_periods
GROUP BY period_id
