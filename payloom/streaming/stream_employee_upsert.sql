-- uses: ranked_employees
SELECT * EXCLUDE (in_full_load, place, place_in_table) FROM ranked_employees WHERE place = 1
