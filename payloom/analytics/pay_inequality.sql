-- uses: int_payroll_enriched
-- The step from one total to the next lies between every pair with one total on either side of it.
WITH totals AS (
    SELECT country_code, period_year, sum(gross_pay_usd) AS gross
    FROM int_payroll_enriched
    WHERE is_successful AND employee_id IS NOT NULL
    GROUP BY country_code, period_year, employee_id
    HAVING gross > 0
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY country_code, period_year) AS n,
           row_number() OVER richest_first AS place, gross - lead(gross) OVER richest_first AS step
    FROM totals
    WINDOW richest_first AS (PARTITION BY country_code, period_year ORDER BY gross DESC)
)
SELECT country_code, period_year, count(*) AS employee_count,
       CAST(sum(gross) AS DECIMAL(22, 2)) AS total_gross_usd,
       CAST(coalesce(sum(step * place * (n - place)), 0) AS DOUBLE) / (count(*) * sum(gross)) AS gini,
       CAST(sum(gross) FILTER (place <= ceil(n / 10)) AS DOUBLE) / sum(gross) AS top_tenth_share
FROM ranked
GROUP BY country_code, period_year
