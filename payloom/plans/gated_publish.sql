-- uses: clean_employees as stg_employees, clean_transactions as stg_transactions, country_totals
SELECT * FROM country_totals
