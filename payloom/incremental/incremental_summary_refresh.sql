-- uses: transactions_upsert as stg_transactions, current_terms as stg_employees, payroll_summary
SELECT * FROM payroll_summary
