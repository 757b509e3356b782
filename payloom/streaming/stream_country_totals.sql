-- uses: latest_streamed_transactions as stg_transactions, country_totals
SELECT * FROM country_totals
