-- uses: staged_employee_records
WITH per_load AS (
    SELECT DISTINCT ON (employee_id, _loaded_at) *, (country_code, department, salary_usd, is_active) AS terms
    FROM staged_employee_records
    ORDER BY country_code DESC NULLS LAST, department DESC NULLS LAST, salary_usd DESC NULLS LAST,
             is_active DESC NULLS LAST
), starts AS (
    SELECT * FROM per_load
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY employee_id ORDER BY _loaded_at)
)
SELECT employee_id, CAST(row_number() OVER in_order AS INTEGER) AS version,
       country_code, department, salary_usd, is_active,
       _loaded_at AS valid_from, lead(_loaded_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY employee_id ORDER BY _loaded_at)
