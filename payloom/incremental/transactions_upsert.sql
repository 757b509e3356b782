-- uses: ranked_transactions
SELECT * EXCLUDE (in_full_load, place, place_in_table) FROM ranked_transactions WHERE place = 1
