-- uses: employee_history, staged_employee_records
-- Opening and closing figures are counted afresh from the versions in force at those moments.
WITH loads AS (
    SELECT min(_loaded_at) AS first_load, max(_loaded_at) AS last_load FROM staged_employee_records
), posts AS (
    SELECT *, lag(is_active) OVER in_order IS TRUE AS was_active, lag(department) OVER in_order AS came_from,
           lead(is_active) OVER in_order IS TRUE AS stays_active, lead(department) OVER in_order AS goes_to
    FROM employee_history
    WINDOW in_order AS (PARTITION BY employee_id ORDER BY version)
    QUALIFY is_active
), months AS (
    SELECT department, first_load,
           unnest(generate_series(date_trunc('month', min(valid_from)), last_load, INTERVAL 1 MONTH)) AS month
    FROM posts, loads
    GROUP BY department, first_load, last_load
), seen AS (
    SELECT posts.*, month,
           valid_from > first_load AND date_trunc('month', valid_from) = month AS comes,
           date_trunc('month', valid_to) = month AS goes,
           (valid_from < month OR valid_from = first_load) AND coalesce(valid_to, 'infinity') >= month AS opens,
           valid_from < month + INTERVAL 1 MONTH
               AND coalesce(valid_to, 'infinity') >= month + INTERVAL 1 MONTH AS closes
    FROM months JOIN posts ON posts.department IS NOT DISTINCT FROM months.department
)
SELECT department, CAST(month AS DATE) AS month_start,
       count(*) FILTER (opens) AS opening_headcount,
       CAST(coalesce(sum(salary_usd) FILTER (opens), 0) AS DECIMAL(22, 2)) AS opening_salaries_usd,
       count(*) FILTER (comes AND NOT was_active) AS joiners,
       count(*) FILTER (goes AND NOT stays_active) AS leavers,
       count(*) FILTER (comes AND was_active AND came_from IS DISTINCT FROM department) AS transfers_in,
       count(*) FILTER (goes AND stays_active AND goes_to IS DISTINCT FROM department) AS transfers_out,
       joiners - leavers + transfers_in - transfers_out AS headcount_change,
       CAST(coalesce(sum(salary_usd) FILTER (closes), 0) - opening_salaries_usd AS DECIMAL(22, 2))
           AS salary_change_usd,
       count(*) FILTER (closes) AS closing_headcount,
       CAST(coalesce(sum(salary_usd) FILTER (closes), 0) AS DECIMAL(22, 2)) AS closing_salaries_usd
FROM seen
GROUP BY department, month
