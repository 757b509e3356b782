-- uses: int_payroll_enriched, period_spans
WITH closed AS (
    SELECT period_id, period_start, period_start - max(period_start) OVER () AS days_back
    FROM period_spans
    WHERE period_id LIKE 'PP%' AND period_start IS NOT NULL
      AND period_id IN (SELECT period_id FROM stg_pay_periods WHERE pay_date < CAST(_loaded_at AS DATE))
), series AS (
    SELECT country_code, department, axis.period_start, axis.days_back,
           coalesce(sum(gross_pay_usd) FILTER (closed.days_back = axis.days_back), 0) AS gross
    FROM int_payroll_enriched JOIN closed USING (period_id),
         (SELECT DISTINCT period_start, days_back FROM closed) AS axis
    WHERE is_successful
    GROUP BY ALL
), lines AS (
    SELECT country_code, department, max(period_start) AS latest, unnest([30, 60, 90]) AS ahead,
           regr_intercept(gross, days_back) AS intercept, regr_slope(gross, days_back) AS slope
    FROM series
    GROUP BY country_code, department
    HAVING count(*) >= 2
)
SELECT country_code, department, latest + ahead AS period_start, intercept + slope * ahead AS forecast_gross_usd
FROM lines
