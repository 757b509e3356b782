-- uses: duplicate_values, unaccepted_values, orphan_transactions
WITH counted (model, column_name, test, failures) AS (
    SELECT 'stg_employees', unnest(['employee_id', 'email', 'country_code', 'salary_usd']), 'not_null',
           count(*) - unnest([count(employee_id), count(email), count(country_code), count(salary_usd)])
    FROM stg_employees
    UNION ALL
    SELECT 'stg_transactions', unnest(['transaction_id', 'employee_id', 'net_pay_usd']), 'not_null',
           count(*) - unnest([count(transaction_id), count(employee_id), count(net_pay_usd)])
    FROM stg_transactions
    UNION ALL
    SELECT model, column_name, 'unique', count(value)
    FROM (VALUES ('stg_employees', 'employee_id'), ('stg_employees', 'email'),
                 ('stg_transactions', 'transaction_id')) AS tested (model, column_name)
    LEFT JOIN duplicate_values USING (model, column_name)
    GROUP BY model, column_name
    UNION ALL
    SELECT model, column_name, 'accepted_values', count(value)
    FROM (VALUES ('stg_employees', 'country_code'), ('stg_transactions', 'status'))
        AS tested (model, column_name)
    LEFT JOIN unaccepted_values USING (model, column_name)
    GROUP BY model, column_name
    UNION ALL
    SELECT 'stg_transactions', 'employee_id', 'relationships', count(*)
    FROM orphan_transactions
    WHERE unknown_employee
)
SELECT *, failures = 0 AS passed FROM counted
