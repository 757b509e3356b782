-- uses: stream_file_ingest as stg_transactions, int_payroll_enriched
SELECT * FROM int_payroll_enriched
