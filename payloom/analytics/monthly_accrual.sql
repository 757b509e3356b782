-- uses: int_payroll_enriched, period_spans
WITH months AS (
    SELECT period_id, CAST(date_trunc('month', covered) AS DATE) AS month_start, count(*) AS day_count
    FROM (SELECT period_id, unnest(generate_series(period_start, period_end, INTERVAL 1 DAY)) AS covered
          FROM period_spans)
    GROUP BY ALL
), shares AS (
    SELECT *, sum(day_count) OVER (PARTITION BY period_id ORDER BY month_start) AS elapsed,
           sum(day_count) OVER (PARTITION BY period_id) AS whole
    FROM months
), totals AS (
    SELECT period_id, country_code, department, CAST(coalesce(sum(gross_pay_usd), 0) * 100 AS HUGEINT) AS cents
    FROM int_payroll_enriched
    WHERE is_successful
    GROUP BY ALL
), accrued AS (
    SELECT *, (2 * cents * elapsed + sign(cents) * whole) // (2 * whole) AS so_far
    FROM totals JOIN shares USING (period_id)
)
SELECT period_id, country_code, department, month_start, CAST(day_count AS INTEGER) AS day_count,
       CAST(0.01 * (so_far - lag(so_far, 1, 0) OVER by_month) AS DECIMAL(22, 2)) AS accrued_gross_usd
FROM accrued
WINDOW by_month AS (PARTITION BY period_id, country_code, department ORDER BY month_start)
