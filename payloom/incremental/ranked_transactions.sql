-- uses: staged_transaction_records
-- Every version of a transaction, with its place among all versions and among those of its own table.
SELECT *, row_number() OVER (PARTITION BY transaction_id, in_full_load ORDER BY place) AS place_in_table
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY _loaded_at DESC, processed_at DESC NULLS LAST, employee_id DESC NULLS LAST,
                 period_id DESC NULLS LAST, gross_pay_usd DESC NULLS LAST, deductions_usd DESC NULLS LAST,
                 net_pay_usd DESC NULLS LAST, currency_code DESC NULLS LAST, status DESC NULLS LAST) AS place
    FROM staged_transaction_records
)
