-- uses: stg_employees
-- levenshtein counts bytes here, so each pair is first rewritten with one byte per code point.
WITH people AS (
    SELECT DISTINCT employee_id, country_code, hire_date, string_split(lower(full_name), '') AS letters
    FROM stg_employees
), pairs AS (
    SELECT a.employee_id AS employee_id_a, b.employee_id AS employee_id_b, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM people AS a JOIN people AS b USING (country_code, hire_date)
    WHERE a.employee_id < b.employee_id AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT employee_id_a, employee_id_b,
       CAST(min(levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], ''))) AS INTEGER)
           AS distance
FROM pairs
GROUP BY employee_id_a, employee_id_b
HAVING distance <= 2
