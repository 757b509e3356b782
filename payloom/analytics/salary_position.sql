-- uses: stg_employees
SELECT *,
       count(*) OVER peers AS peer_count,
       rank() OVER (peers ORDER BY salary_usd DESC) AS salary_rank,
       cume_dist() OVER (peers ORDER BY salary_usd) AS share_at_or_below,
       salary_usd / median(CAST(salary_usd AS DOUBLE)) OVER peers AS ratio_to_median
FROM (SELECT DISTINCT employee_id, country_code, department, salary_usd
      FROM stg_employees WHERE is_active AND salary_usd > 0)
WINDOW peers AS (PARTITION BY country_code, department)
