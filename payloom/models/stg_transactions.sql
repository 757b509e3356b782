-- uses: staged_transaction_records
SELECT * EXCLUDE (in_full_load) FROM staged_transaction_records WHERE in_full_load
