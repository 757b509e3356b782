-- Every data line of the inbound files, with its file's header names and its own field values.
WITH numbered AS (
    SELECT file_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
          FROM inbound_files)
), parsed AS (
    SELECT file_id, dataset, line_no,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
           ] END AS fields,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM numbered
    WHERE line <> ''
)
SELECT file_id, record.dataset, record.line_no, heading.fields AS names,
       [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                                '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
             THEN field END
        FOR field IN record.fields] AS fields
FROM parsed AS record
JOIN parsed AS heading USING (file_id)
WHERE heading.is_header AND NOT record.is_header
