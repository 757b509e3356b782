-- uses: ranked_transactions
SELECT * FROM ranked_transactions WHERE NOT in_full_load AND place_in_table = 1
