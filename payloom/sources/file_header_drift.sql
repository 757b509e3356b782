WITH layouts (dataset, expected) AS (
    VALUES ('employees', ['employee_id', 'first_name', 'last_name', 'email', 'country_code', 'department',
                          'hire_date', 'salary_usd', 'is_active', 'created_at']),
           ('pay_periods', ['period_id', 'period_start', 'period_end', 'pay_date', 'period_year',
                            'period_month']),
           ('transactions', ['transaction_id', 'employee_id', 'period_id', 'gross_pay_usd', 'deductions_usd',
                             'net_pay_usd', 'currency_code', 'status', 'processed_at'])
), headers AS (
    SELECT file_id, dataset, expected,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')[1] AS line,
           [regexp_replace(name, '^"(.*)"$', '\1') FOR name IN string_split(line, ',') IF line <> ''] AS names
    FROM inbound_files JOIN layouts USING (dataset)
)
SELECT file_id, dataset,
       [name FOR name IN expected IF NOT list_contains(names, name)] AS missing_columns,
       [name FOR name IN names IF NOT list_contains(expected, name)] AS extra_columns,
       places <> list_sort(places) AS reordered
FROM (SELECT *, [list_position(names, name) FOR name IN expected IF list_contains(names, name)] AS places
      FROM headers)
WHERE names <> expected
